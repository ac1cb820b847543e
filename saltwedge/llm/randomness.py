"""Statistical randomness tests for tokens, implemented as Spark expressions.

The null hypothesis is that symbols are drawn independently and uniformly from the token's alphabet. Each test
uses moments computed for the token's length (Knuth, The Art of Computer Programming, section 3.3.2).
"""

import math
import re
from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwedge.functions.stats import two_sided_p_value
from saltwedge.functions.values import bind_once
from saltwedge.llm.expressions import array_sum

# Alphabets used to encode keys, smallest first. All have an even number of symbols.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Character classes whose frequencies in words and identifiers differ from those in random strings.
_CHARACTER_CLASSES = (
    "aeiouAEIOU",
    "bcdfghjklmnpqrstvwxyz",
    "BCDFGHJKLMNPQRSTVWXYZ",
    digits,
    "+/-_",
)
_MIN_P_VALUE = 1e-30


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet that contains every symbol in the token, or null if there is none."""
    candidates = [
        F.when(token.rlike(rf"\A[{re.escape(symbols)}]+\z"), symbols)
        for symbols in ENCODINGS.values()
    ]
    return F.coalesce(*candidates)


def randomness_p_values(token: Column, alphabet: Column) -> Column:
    """Return p-values for the character class frequency, symbol frequency, runs and serial correlation tests.

    The token must have at least two symbols. The second test controls for the first, and the fourth for the
    third, so that all four are uncorrelated.
    """
    alphabet_size = F.length(alphabet)
    length = F.length(token)

    def run_uniformity_tests(codes: Column) -> Column:
        def compute_p_values(class_counts: Column) -> Column:
            between_chi2 = array_sum(
                class_counts, lambda c: F.pow(c.seen - c.expected, 2) / c.expected
            )
            sum_of_squares = array_sum(
                F.array_distinct(codes),
                lambda code: F.pow(_count(codes, lambda c: c == code), 2),
            )
            within_chi2 = (
                sum_of_squares * alphabet_size / length - length - between_chi2
            )
            num_classes = F.array_size(class_counts)
            return F.array(
                _chi_squared_tail(between_chi2, num_classes - 1),
                _chi_squared_tail(within_chi2, alphabet_size - num_classes),
            )

        return bind_once(_class_counts(token, alphabet), compute_p_values)

    def run_independence_tests(codes: Column) -> Column:
        z_scores = F.transform(
            codes,
            lambda code: (code - (alphabet_size + 1) / 2)
            / F.sqrt((alphabet_size * alphabet_size - 1) / 12),
        )
        lag_products = bind_once(
            z_scores,
            lambda z: F.transform(
                F.slice(z, 2, length - 1), lambda next_z, i: next_z * z[i]
            ),
        )

        def compute_p_values(products: Column) -> Column:
            # A run ends where adjacent symbols fall in different halves of the alphabet. The runs statistic and the
            # serial correlation statistic have a correlation of 3/4.
            runs = array_sum(products, F.signum)
            serial = array_sum(products)
            sums = F.array(runs, (serial - 0.75 * runs) / math.sqrt(1 - 0.75**2))
            return F.transform(
                F.transform(sums, lambda total: total / F.sqrt(length - 1)),
                two_sided_p_value,
            )

        return bind_once(lag_products, compute_p_values)

    codes = F.transform(F.split(token, ""), lambda symbol: F.position(symbol, alphabet))
    return bind_once(
        codes,
        lambda bound_codes: F.concat(
            run_uniformity_tests(bound_codes), run_independence_tests(bound_codes)
        ),
    )


def combined_p_value(p_values: Column) -> Column:
    """Combine the four ``randomness_p_values`` using Fisher's method. A small value indicates a non-random token."""
    neg_log_sum = array_sum(
        p_values, lambda p: -F.log(F.greatest(p, F.lit(_MIN_P_VALUE)))
    )
    return bind_once(
        neg_log_sum, lambda x: F.exp(-x) * (1 + x + x * x / 2 + x * x * x / 6)
    )


def _count(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_size(F.filter(values, predicate))


def _class_counts(token: Column, alphabet: Column) -> Column:
    """Return the token's observed (``seen``) and ``expected`` counts for each character class in the alphabet."""

    def count_symbols(text: Column, symbols: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, symbols, ""))).cast(
            "double"
        )

    def build_counts(symbols: str) -> Column:
        expected = (
            count_symbols(alphabet, symbols) * F.length(token) / F.length(alphabet)
        )
        return F.struct(
            count_symbols(token, symbols).alias("seen"), expected.alias("expected")
        )

    return F.filter(
        F.array(*map(build_counts, _CHARACTER_CLASSES)),
        lambda counts: counts.expected > 0,
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty (1931) cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    z_score = (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    return bind_once(
        z_score, lambda z: F.abs((z < 0).cast("double") - two_sided_p_value(z) / 2)
    )
