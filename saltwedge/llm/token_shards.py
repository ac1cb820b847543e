"""Store token ids in compressed files with random access to individual documents.

A shard is a ``seekable`` Zstandard file with one frame per document, in ascending ``doc_id`` order. Token ids are
little-endian, two bytes wide if the vocabulary allows and otherwise four. The file's metadata (``note``) holds that
width in one byte, followed by the document ids in eight bytes each. Any remaining frames are documents with a null id.

Every task attempt writes to a unique file name. The Parquet table ``manifest``, written last, lists the shards
of the committed attempts, so a lost executor leaves at worst an orphaned file.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saltwedge.llm.expressions import text_or_empty
from saltwedge.llm.seekable import FrameReader, FrameWriter
from saltwedge.llm.tokenizing import BroadcastTokenizer
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.skew.partitions import fan_out
from saltwedge.storage import filesystem
from saltwedge.storage.scratch import materialise

MAX_SHARD_DOCUMENTS = 250_000

_SHARD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "number": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_BATCH_BYTES = 4 << 20


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_token_id: int,
    max_documents: int = MAX_SHARD_DOCUMENTS,
) -> None:
    """Tokenize each text without truncation, append ``eos_token_id``, and write the shards and their manifest.

    A null or empty text produces only the EOS token. Rows with the same id are all written, ordered by text
    hash, and null ids sort last. Empty input produces an empty manifest, and other columns are
    ignored. Raises ``FileExistsError`` if the location already has a manifest.
    """
    spark = docs.sparkSession
    location = filesystem.qualify_path(spark, location)
    if filesystem.exists(spark, f"{location}/manifest"):
        raise FileExistsError(f"{location} already holds token shards")
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, tokenizer, eos_token_id)
        for shard_number, first_doc in enumerate(
            documents, TaskContext.get().partitionId() << 32
        ):
            yield _write_shard(
                location,
                shard_number,
                chain([first_doc], islice(documents, max_documents - 1)),
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialise(
        sorted_texts.mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA))
    )
    manifest = with_exclusive_prefix_sum(shards, "start", F.col("n_tokens"), ["number"])
    manifest.write.parquet(f"{location}/manifest")


def read_token_shards(
    spark: SparkSession,
    location: str,
    requested_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``token_ids`` from the shards.

    Given ``requested_ids``, a DataFrame of ``doc_id``, only the matching shards are opened and only the matching
    frames are decompressed; unknown ids are skipped. With ``as_bytes``, token ids are returned as little-endian
    32-bit integers in one binary value. A corrupt frame fails the job.
    """
    location = filesystem.qualify_path(spark, location)
    manifest_path = filesystem.escape_glob(f"{location}/manifest")
    shards = spark.read.schema(
        from_arrow_schema(_SHARD_SCHEMA).add("start", "long")
    ).parquet(manifest_path)
    if requested_ids is None:
        requests = shards.selectExpr(
            "file", "start", "CAST(NULL AS array<int>) AS frames"
        )
    else:
        requests = (
            shards.selectExpr("file", "start", "posexplode(doc_ids) AS (frame, doc_id)")
            .join(requested_ids.select("doc_id").distinct(), "doc_id", "left_semi")
            .groupBy("file", "start")
            .agg(F.sort_array(F.collect_list("frame")).alias("frames"))
        )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return fan_out(requests, "file").mapInArrow(
        partial(_read_shards, location=location, as_bytes=as_bytes), schema
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: BroadcastTokenizer, eos_token_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        encoder, doc_ids = tokenizer.encoder(), iter(batch["doc_id"].to_pylist())
        token_dtype = (
            "<u2" if max(encoder.vocabulary_size - 1, eos_token_id) < 2**16 else "<u4"
        )
        for token_lists in encoder.encode(batch["text"]):
            lengths = token_lists.value_lengths().to_numpy()
            ids_with_eos = np.insert(
                token_lists.flatten().to_numpy().astype(token_dtype),
                lengths.cumsum(),
                eos_token_id,
            )
            yield from (
                (next(doc_ids), ids)
                for ids in np.split(ids_with_eos, (lengths + 1).cumsum()[:-1])
            )


def _write_shard(
    location: str, shard_number: int, documents: Iterable[tuple[int, np.ndarray]]
) -> pa.RecordBatch:
    relative_path = f"shards/{uuid.uuid4().hex}.zst"
    fs, path = filesystem.task_filesystem(f"{location}/{relative_path}")
    fs.create_dir(posixpath.dirname(path))
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as stream:
        writer = FrameWriter(stream)
        for doc_id, token_ids in documents:
            writer.add(token_ids.tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
        non_null_ids = np.array(
            [doc_id for doc_id in doc_ids if doc_id is not None], "<i8"
        )
        writer.finish(bytes([token_ids.itemsize]) + non_null_ids.tobytes())
    manifest_entry = {
        "file": relative_path,
        "number": shard_number,
        "n_tokens": n_tokens,
        "doc_ids": doc_ids,
    }
    return pa.RecordBatch.from_pylist([manifest_entry], _SHARD_SCHEMA)


def _read_shards(
    batches: Iterator[pa.RecordBatch], location: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = filesystem.task_filesystem(f"{location}/{request['file']}")
        with fs.open_input_file(path) as stream:
            yield from _read_frames(
                FrameReader(stream), request["start"], request["frames"], as_bytes
            )


def _read_frames(
    reader: FrameReader,
    shard_offset: int,
    requested_frames: list[int] | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    token_width = reader.note[0]
    non_null_ids = pa.array(np.frombuffer(reader.note[1:], "<i8"))
    doc_ids = pa.concat_arrays(
        [non_null_ids, pa.nulls(len(reader.sizes) - len(non_null_ids), pa.int64())]
    )
    token_counts = reader.sizes // token_width
    offsets = shard_offset + token_counts.cumsum() - token_counts
    frames = (
        np.arange(len(doc_ids))
        if requested_frames is None
        else np.array(requested_frames)
    )
    for chunk in np.split(
        frames,
        np.flatnonzero(np.diff(reader.sizes[frames].cumsum() // _BATCH_BYTES)) + 1,
    ):
        ids = [
            np.frombuffer(reader.read(frame), f"<u{token_width}").astype("<i4")
            for frame in chunk
        ]
        token_ids = pa.array([row.tobytes() for row in ids] if as_bytes else ids)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(chunk),
                "start": offsets[chunk],
                "n_tokens": token_counts[chunk],
                "token_ids": token_ids,
            }
        )
