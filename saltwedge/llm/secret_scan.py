"""Detect credentials in text with known patterns and randomness tests, using only built-in Spark functions.

Every candidate token is run through the ``randomness`` tests. Identifiers and paths are rejected as non-random,
and tokens that are indistinguishable from random are reported. Multiple testing requires false discovery rate
control, and test power depends on token length. The Benjamini-Hochberg procedure (1995) is therefore applied to
all distinct tokens in the corpus, stratified by encoding and length bucket. It rejects readily in strata where
most tokens are non-random, and requires strong evidence where most are keys.

Below 20 characters, the tests can rarely reject an individual identifier, but the p-value distribution is still
informative. Such a stratum is rejected entirely if most of the tokens it would report are non-random.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.functions.values import bind_once
from saltwedge.llm.randomness import (
    randomness_p_values,
    combined_p_value,
    infer_alphabet,
)
from saltwedge.llm.spans import (
    SPANS_TYPE,
    Pattern,
    add_spans,
    find_spans,
    pattern_spans,
    redact,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
PATTERNS = (
    Pattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}", marker="AKIA"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

FALSE_DISCOVERY_RATE = 0.02

# Require letters mixed with digits, or several case changes, since plain words and numbers are not encoded data.
_MIXED_CHARACTERS_PATTERN = (
    r"[0-9][+/_-]?[A-Za-z]|[A-Za-z][+/_-]?[0-9]|[a-z][A-Z]++[a-z]++[A-Z]"
)
_SHORT_TOKEN_LENGTH = 20
# P-values are rounded up to a grid with this many steps per power of ten, so they can be counted instead of sorted.
_GRID_STEPS = 20
_GRID_DECADES = 20


@dataclass(frozen=True)
class TokenCriteria:
    """Criteria for treating a run of letters, digits and '+/_-' as a candidate key. Known patterns are unaffected.

    With ``min_length`` below 12, tokens have too little entropy to be keys, and the tests reject few identifiers.
    ``mixed_only`` requires letters mixed with digits or repeated case changes; without it, long words are tested too.
    """

    min_length: int = 12
    mixed_only: bool = True

    def pattern(self) -> Pattern:
        """Build the pattern that matches candidate tokens."""
        if self.min_length < 2:
            raise ValueError("the tests need at least two symbols")
        mixed_regex = _MIXED_CHARACTERS_PATTERN if self.mixed_only else ""
        return Pattern(
            "random",
            f"[A-Za-z0-9+/_-]{{{self.min_length},}}",
            lambda token: token.rlike(mixed_regex),
        )


def compute_p_value_cutoffs(
    docs: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    criteria: TokenCriteria = TokenCriteria(),
) -> dict[str, float]:
    """Compute the p-value at or below which a token is non-random, for each stratum of alphabet size and length.

    At most roughly a fraction ``fdr`` of the distinct tokens rejected in a stratum are actually random, except in
    short-token strata that are rejected entirely. Strata with no rejections are omitted. There are at most a few
    hundred strata, regardless of corpus size.
    """
    pattern = criteria.pattern()
    tokens = docs.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(pattern.regex), 0)).alias(
            "token"
        )
    )
    scored = (
        tokens.filter(pattern.check(F.col("token")))
        .distinct()
        .select(F.inline(F.array(_score_randomness(F.col("token")))))
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy("p_value")
    ) / F.sum("count").over(stratum_window)
    # Half of the random tokens have a p-value above 0.5, while few non-random tokens do (Storey, 2002).
    estimated_random_count = F.expr("2 * (1 + sum(IF(p_value > 0.51, count, 0)))")
    reported_count = F.expr("sum(IF(p_value <= cutoff, 0, count))")
    should_reject_stratum = F.col("stratum").endswith("short") & (
        estimated_random_count < reported_count / 2
    )
    cutoffs = (
        scored.filter("stratum IS NOT NULL")
        .groupBy("stratum", "p_value")
        .count()
        .withColumn("allowed", fdr * cumulative_fraction)
        .withColumn(
            "cutoff",
            F.expr("max(IF(p_value <= allowed, p_value, NULL))").over(stratum_window),
        )
        .groupBy("stratum")
        .agg(
            F.when(should_reject_stratum, 1.0)
            .otherwise(F.max("cutoff"))
            .alias("cutoff")
        )
        .dropna()
    )
    return dict(cutoffs.collect())


def random_token_spans(
    text: Column,
    cutoffs: Mapping[str, float],
    criteria: TokenCriteria = TokenCriteria(),
) -> Column:
    """Return spans of kind 'random' for the tokens that pass the randomness tests."""
    cutoff_map = F.create_map(*map(F.lit, chain(*cutoffs.items()))).cast(
        "map<string, double>"
    )
    pattern = criteria.pattern()

    def is_random(token: Column) -> Column:
        exceeds_cutoff = bind_once(
            _score_randomness(token),
            lambda score: score.p_value
            > F.coalesce(cutoff_map[score.stratum], F.lit(0.0)),
        )
        return pattern.check(token) & exceeds_cutoff

    # Most texts contain long words but no candidates, so skip computing their match offsets.
    has_candidate = F.exists(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0), pattern.check
    )
    return F.when(
        has_candidate, find_spans(text, pattern._replace(check=is_random))
    ).otherwise(F.array().cast(SPANS_TYPE))


def find_secrets(
    docs: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    criteria: TokenCriteria = TokenCriteria(),
) -> DataFrame:
    """Add ``pattern_spans`` for known-pattern matches, and ``spans``, which also includes random tokens.

    Full texts are scanned twice and never shuffled. All rows are preserved, including duplicates. Null and empty
    texts have no spans, and tokens are deduplicated before computing the cutoffs. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    text = F.col("text")
    cutoffs = compute_p_value_cutoffs(docs, fdr, criteria)
    annotated = docs.withColumn("pattern_spans", pattern_spans(text, PATTERNS))
    return annotated.withColumn(
        "spans",
        add_spans(F.col("pattern_spans"), random_token_spans(text, cutoffs, criteria)),
    )


def redact_secrets(
    docs: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    criteria: TokenCriteria = TokenCriteria(),
) -> DataFrame:
    """Replace the ``find_secrets`` spans in ``text`` with a placeholder, preserving all rows and columns."""
    text = F.col("text")
    cutoffs = compute_p_value_cutoffs(docs, fdr, criteria)
    spans = add_spans(
        pattern_spans(text, PATTERNS), random_token_spans(text, cutoffs, criteria)
    )
    return docs.withColumn("text", redact(text, spans))


def _score_randomness(token: Column) -> Column:
    """Return a token's ``stratum`` and rounded ``p_value``, or null if it matches no encoding.

    Length buckets are logarithmic, with two per doubling of length.
    """

    def score_with_alphabet(alphabet: Column) -> Column:
        neg_log_p = F.least(
            -F.log10(combined_p_value(randomness_p_values(token, alphabet))),
            F.lit(_GRID_DECADES),
        )
        length_bucket = F.floor(2 * F.log2(F.length(token)))
        stratum = F.concat_ws(
            ":",
            F.length(alphabet),
            length_bucket,
            F.when(F.length(token) < _SHORT_TOKEN_LENGTH, "short"),
        )
        p_value = F.pow(10, -F.floor(neg_log_p * _GRID_STEPS) / _GRID_STEPS)
        return F.when(
            alphabet.isNotNull(),
            F.struct(stratum.alias("stratum"), p_value.alias("p_value")),
        )

    return bind_once(infer_alphabet(token), score_with_alphabet)
