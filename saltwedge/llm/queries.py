"""Predefined queries over the ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.llm import curriculum, packing, quality, secret_scan, url_filter
from saltwedge.llm.clustering import cluster_vectors
from saltwedge.llm.embedding_dedup import find_embedding_duplicates
from saltwedge.llm.pii import scan as pii_scan
from saltwedge.llm.pii.examples import generate_synthetic_examples
from saltwedge.llm.pii.tagger import train_tagger
from saltwedge.llm.ranked_search import search
from saltwedge.llm.simhash import cluster_by_simhash
from saltwedge.llm.spans import Pattern, count_kind, format_spans
from saltwedge.llm.substring_dedup import remove_repeated_passages
from saltwedge.llm.token_shards import read_token_shards, write_token_shards
from saltwedge.llm.tokenizing import BroadcastTokenizer, resolve_tokenizer_path
from saltwedge.llm.url_labels import label_pages
from saltwedge.sources.tables import table_path
from saltwedge.storage.filesystem import escape_glob
from saltwedge.storage.scratch import scratch_folder

URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}
# Source weights at the start, middle and end of training. They average 5, 2 and 1, and the share of the
# highest-weighted sources increases over time.
SCHEDULES = ((3, 5, 7), (2, 2, 2), (1.5, 1, 0.5))
MIX_BUDGET = 1.5
MAX_PASSES = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
EMBEDDING_DIMENSIONS = 64
CLUSTERING_SEED = 3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table_name)))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the one-third holdout split used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_metadata() -> list[Column]:
    """Return the quality model's metadata features: the recorded length, in log2 buckets. Language and source are
    excluded so that the model cannot learn a bias towards any of them."""
    return [F.floor(F.log2("n_chars"))]


def train_corpus_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Train the quality model on the labels outside the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(
        read_corpus_table(spark, data_dir), labels, quality_metadata()
    )


def standard_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a curriculum with ``SCHEDULES`` assigned to sources round-robin and a budget of 1.5 times the corpus."""
    return curriculum.plan_curriculum(
        docs,
        curriculum.assign_schedules_round_robin(docs, SCHEDULES),
        MIX_BUDGET,
        MAX_PASSES,
    )


def standard_packing(docs: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Pack each document's tokens, plus an EOS token, into sequences of the default lengths."""
    token_count = (
        BroadcastTokenizer(
            docs.sparkSession, resolve_tokenizer_path(TOKENIZER_FILE)
        ).count()
        + 1
    )
    return packing.pack_documents(docs, token_count, order=order)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked by ``URL_RULES``, falling back to a tree model trained on the crawl."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(label_pages(pages))
    return url_filter.classify_urls(
        pages.select("page_id", "url"), model, URL_RULES
    ).drop("url")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs = read_corpus_table(spark, data_dir)
    return _span_report(
        pii_scan.find_personal_data(
            docs, train_tagger(generate_synthetic_examples(docs))
        ),
        pii_scan.PATTERNS,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence assigned to each document chunk."""
    return standard_packing(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first position."""
    plan = standard_curriculum(read_corpus_table(spark, data_dir))
    sampled_words = (F.col("size") * F.array_size("positions")).alias("taken")
    mix = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return mix.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each embedding."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, probability of high quality and predicted label."""
    docs = read_corpus_table(spark, data_dir)
    scored_docs = quality.with_quality_score(
        docs, train_corpus_quality_model(spark, data_dir), quality_metadata()
    )
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, read them back, and report each document's offset, length and checksum."""
    shard_dir = scratch_folder(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, data_dir),
        shard_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    stored_docs = read_token_shards(spark, shard_dir, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    return _span_report(
        secret_scan.find_secrets(read_corpus_table(spark, data_dir)),
        secret_scan.PATTERNS,
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item, as candidates for benchmark contamination."""
    return search(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, and report cluster compactness and a hash of its centroid."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    centroids, assignments = cluster_vectors(
        vectors, EMBEDDING_DIMENSIONS, seed=CLUSTERING_SEED
    )
    centroid_strings = F.lit(
        [",".join(map(str, centroid)) for centroid in centroids]
    ).cast("array<string>")
    return assignments.withColumn(
        "centroid_sha256", F.sha2(centroid_strings[F.col("cluster")], 256)
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document duplicate an earlier document, and a hash of the remaining text."""
    deduplicated_docs = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _span_report(scanned_docs: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Report counts and a hash of the pattern spans, and all spans as a string. Omits the sensitive text itself."""
    return scanned_docs.select(
        "doc_id",
        *(
            count_kind("pattern_spans", pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in patterns
        ),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
