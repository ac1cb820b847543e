import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from saltwedge.llm.queries import TOKENIZER_FILE
from saltwedge.llm.seekable import CorruptFileError, FrameReader
from saltwedge.llm.token_shards import read_token_shards, write_token_shards
from saltwedge.llm.tokenizing import Encoder, BroadcastTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows, settings


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_whole_text_encoding(name, by_word):
    rng = random.Random(0)
    fragments = [
        *"aZ9 \t\n\x0b\x1c\x85\xa0.,!?'\"<|>#*)éΣİ\u0301😀",
        "the",
        "Word",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    encoder = Encoder(Tokenizer.from_file(resolve_tokenizer_path(name)).to_str())
    assert encoder.by_word == by_word
    for n_texts in (1500, 1, 1500):
        texts = ["".join(rng.choices(fragments, k=i % 12)) for i in range(n_texts)]
        assert [
            ids
            for batch in encoder.encode(pa.array(texts))
            for ids in batch.to_pylist()
        ] == reference_token_ids(texts, name)


def test_documents_round_trip_in_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40))]
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "file"
    ).repartition(5)
    duplicate_df = docs.filter("doc_id = 46")
    null_id_df = docs.filter("doc_id = 9").replace(9, None, "doc_id")
    output_path = str(tmp_path / "odd [name]")
    write_token_shards(
        docs.union(duplicate_df).union(null_id_df),
        output_path,
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
        max_documents=4,
    )

    expected = [[*ids, 1] for ids in reference_token_ids([*texts, texts[46], texts[9]])]
    rows = collect_rows(read_token_shards(spark, output_path).orderBy("start"))
    assert [(row["doc_id"], row["token_ids"]) for row in rows] == list(
        zip([*range(47), 46, None], expected)
    )
    assert [row["start"] + row["n_tokens"] for row in rows] == list(
        accumulate(map(len, expected))
    )
    token_counts = collect_by_id(
        docs.withColumn(
            "tokens",
            BroadcastTokenizer(spark, resolve_tokenizer_path(TOKENIZER_FILE)).count(),
        )
    )
    assert all(
        token_counts[row["doc_id"]]["tokens"] + 1 == row["n_tokens"]
        for row in rows[:-1]
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_path, resolve_tokenizer_path(TOKENIZER_FILE), 1)


def test_null_id_documents_are_written_by_multiple_tasks(spark, tmp_path):
    texts = [prose(seed, words=20) for seed in range(40)]
    docs = documents(spark, texts).selectExpr("bigint(NULL) AS doc_id", "text")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_shards(
            docs, str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 1
        )
    assert len(list(tmp_path.glob("shards/*.zst"))) > 1
    rows = collect_rows(
        read_token_shards(spark, str(tmp_path))
        .filter("doc_id IS NULL")
        .orderBy("start")
    )
    assert sorted(row["token_ids"] for row in rows) == sorted(
        [*ids, 1] for ids in reference_token_ids(texts)
    )
    assert [row["start"] + row["n_tokens"] for row in rows] == list(
        accumulate(row["n_tokens"] for row in rows)
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_shard_is_readable_by_standard_zstd_decompressor(
    spark, tmp_path, end_id, id_type
):
    write_token_shards(
        documents(spark, [prose(1)]),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id,
    )
    (shard,) = tmp_path.glob("shards/*.zst")
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(shard.read_bytes(), read_across_frames=True)
        .read()
    )
    (row,) = collect_rows(read_token_shards(spark, str(tmp_path), as_bytes=True))
    expected = [*reference_token_ids([prose(1)])[0], end_id]
    assert (
        np.frombuffer(content, id_type).tolist()
        == np.frombuffer(row["token_ids"], "<u4").tolist()
        == expected
    )


def test_corruption_is_detected_and_isolated_to_one_document(spark, tmp_path):
    write_token_shards(
        documents(spark, ["a b c d", "e f", "g"]),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
    )
    (shard,) = tmp_path.glob("shards/*.zst")
    # Flip one bit to corrupt the first frame.
    corrupted = bytearray(shard.read_bytes())
    corrupted[11] ^= 1
    shard.write_bytes(corrupted)

    requested_ids_df = spark.range(1, 9).toDF("doc_id")
    actual = collect_by_id(
        read_token_shards(
            spark, str(tmp_path), requested_ids_df.union(requested_ids_df)
        )
    )
    assert {
        doc_id: (row["start"], row["n_tokens"]) for doc_id, row in actual.items()
    } == {1: (5, 3), 2: (8, 2)}
    with pytest.raises(PySparkException, match="frame 0 does not match its checksum"):
        read_token_shards(spark, str(tmp_path)).collect()
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(pa.BufferReader(corrupted[:-1]))


def test_empty_input_round_trips(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 1
    )
    assert collect_rows(read_token_shards(spark, str(tmp_path))) == []
