"""Allow or block pages by URL, using a matching rule or falling back to gradient-boosted trees.

The model uses only features of the URL string, so it needs no page content and generalises to unseen hosts.
Classification is a single pass over the pages, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, bind_once
from saltwedge.llm.expressions import array_sum, text_or_empty
from saltwedge.llm.training import bounded_sample
from saltwedge.skew.joins import (
    broadcast_if_small,
    null_safe_join,
    prepare_lookup_table,
)
from saltwedge.sources.tables import create_small_dataframe
from saltwedge.storage.scratch import materialise

ALLOW, BLOCK = "allow", "block"

# Maximum number of labelled URLs used for training.
MAX_TRAINING_ROWS = 100_000

_SUFFIX_LABEL_COUNTS = (1, 2, 3)
_NUM_SUFFIXES = len(_SUFFIX_LABEL_COUNTS) + 1
_NUM_FOLDS = 5
# Each suffix's block rate is smoothed towards the overall rate, which is weighted as this many URLs.
_PRIOR_WEIGHT = 2
_ROWS_PER_TRAINING_TASK = 25_000


@dataclass(frozen=True)
class UrlModel:
    """The fitted GBT model, the ``block_rate`` of each ``suffix``, and the ``prior`` fraction of blocked URLs.

    Unless the training data contains both classes, ``trees`` is None and every URL's score is the prior.
    """

    trees: GBTClassificationModel | None
    suffix_rates: DataFrame
    prior: float


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' up to '/', '?' or '#'; '' for null or no '://'."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'; '' for null or no '://'."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def train_url_model(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 20,
    depth: int = 3,
) -> UrlModel:
    """Fit the model on at most ``max_rows`` distinct pairs of ``url`` and ``blocked``, dropping nulls.

    Suffixes are target-encoded out of fold, with all URLs of a host in the same fold. Otherwise the encoding
    would leak the host's labels, and the model would not generalise to unseen hosts.
    """
    pairs = _deduplicate_labels(labelled).select(
        "url", F.col("blocked").cast("double").alias("label")
    )
    fold = F.pmod(F.crc32("host"), F.lit(_NUM_FOLDS))
    sample = materialise(
        _with_url_parts(bounded_sample(pairs, max_rows, "url", "label")).withColumn(
            "fold", fold
        )
    )
    sample_size, prior = sample.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()

    def smoothed_rate(blocked: Column, total: Column) -> Column:
        return ((blocked + prior * _PRIOR_WEIGHT) / (total + _PRIOR_WEIGHT)).alias(
            "block_rate"
        )

    suffix_counts = (
        sample.select("fold", "label", F.explode("suffixes").alias("suffix"))
        .groupBy("suffix", "fold")
        .agg(F.sum("label").alias("blocked"), F.count("*").alias("seen"))
    )
    suffix_rates = prepare_lookup_table(
        suffix_counts.groupBy("suffix").agg(
            smoothed_rate(F.sum("blocked"), F.sum("seen"))
        )
    )
    if not 0 < prior < 1:
        return UrlModel(None, suffix_rates, prior)

    out_of_fold_counts = [
        F.sum(name).over(Window.partitionBy("suffix")) - F.col(name)
        for name in ("blocked", "seen")
    ]
    out_of_fold_rates = prepare_lookup_table(
        suffix_counts.select("suffix", "fold", smoothed_rate(*out_of_fold_counts))
    )
    examples = _with_features(sample, out_of_fold_rates, prior).select(
        "features", "label"
    )
    examples = materialise(
        examples.repartition(sample_size // _ROWS_PER_TRAINING_TASK + 1)
    )
    gbt_model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0).fit(
        examples
    )
    return UrlModel(gbt_model, suffix_rates, prior)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule``, ``verdict`` and the model's ``block_score``.

    ``rules`` maps a host and path prefix, such as 'example.com/en/', to 'allow' or 'block'. A rule matches
    its host and all subdomains. The longest match wins, with ties broken by the longer host. If no rule
    matches, a score at or above ``threshold`` blocks the URL. All rows are kept, including duplicates; a null URL
    is treated as '', which has no host and so matches no rule. Empty input returns no rows, and existing columns
    with the output names are replaced.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule says {ALLOW!r} or {BLOCK!r}, not {sorted(unknown)}")
    urls = _with_url_parts(pages.select(F.struct("*").alias("page"), "url"))
    if model.trees:
        scored = model.trees.transform(
            _with_features(urls, model.suffix_rates, model.prior)
        )
        urls = scored.withColumn(
            "block_score", vector_to_array(F.col("probability"))[1]
        )
    else:
        urls = urls.withColumn("block_score", F.lit(model.prior))

    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": F.coalesce("best.verdict", model_verdict),
        "block_score": F.col("block_score"),
    }
    passthrough_cols = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return _with_best_rule(urls, rules).select(
        *(value.alias(name) for name, value in (passthrough_cols | added_cols).items())
    )


def cross_validate_by_host(
    labelled: DataFrame,
    num_folds: int = 3,
    threshold: float = 0.5,
    train: Callable[[DataFrame], UrlModel] = train_url_model,
) -> DataFrame:
    """Evaluate the model on held-out hosts, returning a row per ``fold`` and a total row with a null ``fold``.

    Hosts are hashed into folds, and each fold is classified, without rules, by a model trained on the others.
    ``urls`` counts distinct labelled URLs, ``blocked`` actual positives, ``flagged`` predicted positives and
    ``caught`` true positives. ``precision`` is null if none is flagged, and ``recall`` if none is blocked.
    Input without labels returns no rows.
    """
    if num_folds < 2:
        raise ValueError("validation needs at least two folds")
    examples = _deduplicate_labels(labelled).withColumn(
        "fold", F.pmod(F.xxhash64(url_host("url")), F.lit(num_folds))
    )
    predictions = [
        classify_urls(
            examples.filter(F.col("fold") == fold),
            train(examples.filter(F.col("fold") != fold)),
            {},
            threshold,
        )
        for fold in range(num_folds)
    ]
    is_flagged = F.col("verdict") == BLOCK
    return (
        reduce(DataFrame.union, predictions)
        .rollup("fold")
        .agg(
            F.count("*").alias("urls"),
            F.count_if("blocked").alias("blocked"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & F.col("blocked")).alias("caught"),
        )
        .withColumns(
            {
                "precision": F.try_divide("caught", "flagged"),
                "recall": F.try_divide("caught", "blocked"),
            }
        )
    )


def _deduplicate_labels(labelled: DataFrame) -> DataFrame:
    # Materialise before filtering: labels can be expensive to compute, and predicate pushdown would compute them twice.
    return materialise(
        labelled.select("url", F.col("blocked").cast("boolean")).distinct()
    ).dropna()


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``suffixes``, the hashes of the domain suffixes and the path's file extension."""
    host_suffixes = [
        F.concat(F.lit(f"{label_count}:"), F.substring_index("host", ".", -label_count))
        for label_count in _SUFFIX_LABEL_COUNTS
    ]
    extension = F.concat(F.lit("."), F.lower(F.regexp_extract("path", r"\.(\w+)\z", 1)))
    parsed = df.withColumns(
        {"url": text_or_empty("url"), "host": url_host("url"), "path": url_path("url")}
    )
    return parsed.withColumn(
        "suffixes", F.array(*map(F.xxhash64, [*host_suffixes, extension]))
    )


def _with_features(urls: DataFrame, rates: DataFrame, prior: float) -> DataFrame:
    for index in range(_NUM_SUFFIXES):
        keyed = urls.withColumn("suffix", F.col("suffixes")[index])
        joined = null_safe_join(keyed, rates, rates.drop("block_rate").columns, "left")
        urls = joined.withColumn(
            f"rate_{index}", F.coalesce("block_rate", F.lit(prior))
        ).drop("block_rate")
    features = [
        *_lexical_features(),
        *(F.col(f"rate_{index}") for index in range(_NUM_SUFFIXES)),
    ]
    return urls.withColumn(
        "features",
        array_to_vector(F.array(*(value.cast("double") for value in features))),
    )


def _lexical_features() -> list[Column]:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    lengths = [F.length(part) for part in (url, host, path, query)]
    depths = [
        count_matches(host, r"\."),
        count_matches(host, "-"),
        count_matches(path, "[^/]+"),
    ]
    digit_ratios = [
        count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
        for part in (url, host, path)
    ]
    param_counts = [count_matches(query, "[^&]+"), count_matches(query, "=")]
    return [
        *lengths,
        *depths,
        *digit_ratios,
        _entropy(url),
        _entropy(host),
        *param_counts,
    ]


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character, or 0 for ''."""

    def entropy_term(character: Column) -> Column:
        return bind_once(
            1 - F.length(F.replace(text, character)) / F.length(text),
            lambda p: -p * F.log2(p),
        )

    return F.coalesce(
        F.when(
            text != "", array_sum(F.array_distinct(F.split(text, "")), entropy_term)
        ),
        F.lit(0.0),
    )


def _with_best_rule(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest matching rule as ``best``, using one join per distinct number of domain labels in the rules."""
    rules_by_label_count = defaultdict(lambda: defaultdict(list))
    for rule, verdict in rules.items():
        host = rule.partition("/")[0]
        rules_by_label_count[host.count(".") + 1][host.lower()].append(
            (len(rule), len(host), rule[len(host) :], rule, verdict)
        )

    rule_type = "struct<length: int, host_length: int, prefix: string, rule: string, verdict: string>"
    urls = urls.withColumn("best", F.lit(None).cast(rule_type))
    for label_count, rules_by_host in rules_by_label_count.items():
        lookup = create_small_dataframe(
            urls.sparkSession,
            list(rules_by_host.items()),
            f"ending string, rules array<{rule_type}>",
        )
        keyed = urls.withColumn("ending", F.substring_index("host", ".", -label_count))
        matching_rules = F.filter(
            "rules", lambda rule: F.col("path").startswith(rule.prefix)
        )
        joined = null_safe_join(
            keyed, broadcast_if_small(lookup, len(rules)), ["ending"], "left"
        )
        urls = joined.withColumn(
            "best", F.greatest("best", F.array_max(matching_rules))
        ).drop("rules")
    return urls
