"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All
stages except the last preserve the ``documents`` schema. Each output is checkpointed to Parquet and read back by
the next stage, so losing an executor recomputes at most part of one stage.

All stages handle texts of any length without truncation and return empty output for empty input. Extra columns,
regardless of name, pass through unchanged until the last stage, which ignores them.
"""

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.llm import curriculum, quality, queries, secret_scan, simhash
from saltwedge.session import get_session
from saltwedge.storage.filesystem import escape_glob
from saltwedge.storage.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Rows are scored independently, so duplicates get the same result. Null text is scored as an empty string.
    """
    return quality.filter_by_quality_score(
        docs,
        queries.train_corpus_quality_model(spark, sf_dir),
        queries.quality_metadata(),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates.

    The first document by id (nulls last), then by text, is kept. Exact duplicates share a cluster, as do all
    null and blank texts.
    """
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust ``n_chars`` by the change in text length.

    All rows are preserved, including duplicates. A null ``text`` or ``n_chars`` stays null.
    """
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = secret_scan.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row for each time the curriculum samples a document.

    A null source is treated as a regular source, and duplicate rows as separate documents. Texts with no words
    are excluded. Ties in position are broken by id.
    """
    return curriculum.apply_curriculum(
        docs, queries.standard_curriculum(docs), keep_position=False
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, in file order for a plain scan and input order otherwise.

    All rows are packed, including duplicates. Null or empty text yields only an end-of-document token.
    """
    # The alias hides file metadata unless the input is a plain scan, so file order cannot override a later sort.
    docs = docs.alias("given")
    return queries.standard_packing(docs, _row_order(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage's output is written under ``location``, which defaults to a new directory in shared scratch space.
    """
    location = location or scratch_folder(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{name}")
        docs = spark.read.parquet(escape_glob(f"{location}/{name}"))
    return docs


def _row_order(docs: DataFrame) -> list[Column]:
    """Return sort keys: source file and row index if file metadata is available, otherwise current row order."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    # Sort by file name length first, because part-file numbers can exceed their five-digit padding.
    return [
        F.length(file_metadata["file_name"]),
        file_metadata["file_name"],
        file_metadata["row_index"],
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables, arguments.out)
