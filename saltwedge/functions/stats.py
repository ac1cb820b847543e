"""Statistical expressions that are not built into Spark."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName

# Rational approximation of the normal tail, highest power first: Hart (1968), algorithm 5666, as printed in
# West (2005), "Better approximations to cumulative normal functions". Its absolute error is below 1e-14.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def two_sided_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    x = F.abs(z)
    return (
        F.exp(x * x / -2)
        * 2
        * _evaluate_polynomial(x, _TAIL_NUMERATOR)
        / _evaluate_polynomial(x, _TAIL_DENOMINATOR)
    )


def _evaluate_polynomial(x: Column, coefficients: tuple[float, ...]) -> Column:
    return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)


def sorted_median_sql(array_sql: str) -> str:
    """Build SQL for the median of a sorted array, averaging the middle two values. An empty array gives null."""
    lower_index = f"int((size({array_sql}) - 1) / 2)"
    upper_index = f"int(size({array_sql}) / 2)"
    return (
        f"(get({array_sql}, {lower_index}) / 2 + get({array_sql}, {upper_index}) / 2)"
    )
