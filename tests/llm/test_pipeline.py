from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from saltwedge.llm.packing import assemble_sequences
from saltwedge.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, read_corpus_table
from saltwedge.llm.simhash import simhash
from saltwedge.llm.tokenizing import resolve_tokenizer_path
from saltwedge.skew import joins
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    settings,
    read_stored_rows,
    write_files,
)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    layout = collect_rows(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    raw = read_stored_rows(sample_dir, "documents")
    filtered, deduplicated, redacted, mixed = (
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        list(stage_rows[0]) == list(raw[0])
        for stage_rows in (filtered, deduplicated, redacted, mixed)
    )

    def count_containing(substring, rows):
        return sum(substring in row["text"] for row in rows)

    assert 0.8 * len(raw) < len(filtered) and count_containing(
        "!!", filtered
    ) < 0.1 * count_containing("!!", raw)
    fingerprints = np.array(
        [simhash(row["text"].encode()) for row in deduplicated]
    ).view(np.uint64)
    assert (
        0.8 * len(filtered)
        < len(deduplicated)
        == (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3).sum()
        < len(filtered)
    )
    assert (
        len(redacted) == len(deduplicated)
        and count_containing("token = ", redacted) == 0
    )
    assert (
        count_containing("[REDACTED]", redacted)
        == count_containing("token = ", deduplicated)
        > 0
    )
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts.values()) == {1, 2} and {row["text"] for row in mixed} <= {
        row["text"] for row in redacted
    }
    assert (
        Counter(chunk["doc_id"] for chunk in layout if chunk["doc_offset"] == 0)
        == copy_counts
    )
    assert mixed[0]["doc_id"] in {
        chunk["doc_id"] for chunk in layout if chunk["sequence_id"] == 0
    }


def test_packing_sees_same_training_order_after_parquet_round_trip(
    spark, sample_dir, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = corpus_pipeline.mix_sources(
            spark, read_corpus_table(spark, sample_dir), sample_dir
        )
        mixed_df.write.parquet(str(tmp_path / "mixed"))
        expected = collect_rows(
            corpus_pipeline.pack_sequences(spark, mixed_df, sample_dir)
        )
    part_files = sorted(tmp_path.glob("mixed/*.parquet"))
    renumbered = {
        f"part-{number}.parquet": path.read_bytes()
        for number, path in enumerate(part_files, 99_998)
    }
    reloaded_df = spark.read.parquet(write_files(tmp_path / "many", renumbered))
    assert len(part_files) > 2
    assert_same_rows(
        corpus_pipeline.pack_sequences(spark, reloaded_df, sample_dir), expected
    )


def test_every_stage_handles_edge_cases_and_empty_input(spark, sample_dir):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(1), prose(2)], ["web", None])
    null_id_df = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = with_conflicting_columns(
        docs.union(docs).union(null_id_df),
        "score",
        "fingerprint",
        "spans",
        "position",
        "size",
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, sample_dir)
        assert collect_rows(result_df) and (
            result_df.columns == docs.columns or name == "best_fit_packing"
        )
        assert collect_rows(stage(spark, docs.limit(0), sample_dir)) == []


def test_packed_sequences_contain_every_token_of_mixed_corpus(spark, sample_dir):
    texts = [prose(seed, 10 + 40 * seed) for seed in range(30)] + [prose(30, 9000)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, documents(spark, texts, ["books", "web"]), sample_dir
    )
    layout_df = corpus_pipeline.pack_sequences(spark, mixed_df, sample_dir)
    encoded_df = create_small_dataframe(
        spark, enumerate(token_ids), "doc_id bigint, token_ids array<int>"
    )
    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_rows(assemble_sequences(layout_df, encoded_df, -1))
    }

    actual = Counter(
        (
            chunk["doc_id"],
            chunk["doc_offset"] + i,
            sequences[chunk["sequence_id"]][chunk["offset"] + i],
        )
        for chunk in collect_rows(layout_df)
        for i in range(chunk["n_tokens"])
    )
    sampled_ids = [row["doc_id"] for row in collect_rows(mixed_df)]
    assert actual == Counter(
        (doc_id, position, token)
        for doc_id in sampled_ids
        for position, token in enumerate(token_ids[doc_id])
    )
    assert (
        sum(token != -1 for tokens in sequences.values() for token in tokens)
        == actual.total()
    )


def test_stages_return_same_rows_with_broadcast_joins_disabled(
    spark, sample_dir, monkeypatch
):
    docs = read_corpus_table(spark, sample_dir)
    deduplicated = collect_rows(
        corpus_pipeline.drop_near_duplicates(spark, docs, sample_dir)
    )
    mixed = collect_rows(corpus_pipeline.mix_sources(spark, docs, sample_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            corpus_pipeline.drop_near_duplicates(spark, docs, sample_dir), deduplicated
        )
        assert (
            collect_rows(corpus_pipeline.mix_sources(spark, docs, sample_dir)) == mixed
        )


def test_stages_handle_nulls_and_duplicates(spark, sample_dir):
    def count_output_rows(stage, *columns):
        return Counter(
            map(tuple, stage(spark, docs, sample_dir).select(*columns).collect())
        )

    # The password is a dummy test value.
    text = prose(1)
    secret_text = "password = not-a-real-one and so on"
    rows = [
        (1, None, None),
        (2, "", 0),
        (3, text, None),
        (3, text, None),
        (None, text, 5),
        (4, secret_text, len(secret_text)),
    ]
    docs = create_small_dataframe(
        spark,
        [(doc_id, doc_text, None, None, n_chars) for doc_id, doc_text, n_chars in rows],
        DOCUMENTS_SCHEMA,
    )

    filtered = count_output_rows(corpus_pipeline.filter_quality, "doc_id")
    assert filtered[(1,)] == filtered[(2,)] and filtered[(3,)] == 2 * filtered[(None,)]
    assert count_output_rows(corpus_pipeline.drop_near_duplicates, "doc_id") == {
        (1,): 1,
        (3,): 1,
        (4,): 1,
    }
    redacted = Counter([*rows[:-1], (4, "[REDACTED] and so on", 20)])
    assert (
        count_output_rows(corpus_pipeline.redact_secrets, "doc_id", "text", "n_chars")
        == redacted
    )
    assert count_output_rows(
        corpus_pipeline.mix_sources, "doc_id", "source"
    ).keys() == {(3, None), (None, None), (4, None)}
    packed = count_output_rows(
        corpus_pipeline.pack_sequences, "doc_id", F.col("n_tokens") == 1
    )
    assert packed == {
        (1, True): 1,
        (2, True): 1,
        (3, False): 2,
        (None, False): 1,
        (4, False): 1,
    }
