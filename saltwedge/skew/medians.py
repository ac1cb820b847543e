"""Exact medians for groups of any size.

Spark's built-in ``median`` keeps all distinct values of a group in one task's memory. Here only groups within the
size limit are collected. For larger groups, quantile sketches narrow the median's bounds until few values remain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.functions.stats import sorted_median_sql
from saltwedge.skew.groups import max_group_rows, split_by_size
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table

# Number of quantile steps per pass over the candidate values. The sketch's rank error is a quarter of a step.
_QUANTILE_STEPS = 1000


def aggregate_with_medians(
    df: DataFrame, keys: Sequence[str], medians: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*aggregates)`` plus ``medians``, a mapping of output name to numeric column.

    Nulls are skipped and the middle two values averaged. Values must be finite. ``df`` is read repeatedly.
    """
    small_groups, oversized_groups = split_by_size(df, keys)
    # Partial aggregation into lists does not reduce shuffle size, so repartition small groups before collecting them.
    collected = (
        small_groups.repartition(*keys)
        .groupBy(*keys)
        .agg(
            *aggregates,
            *(
                F.expr(f"sort_array(collect_list(double({column}))) AS {name}")
                for name, column in medians.items()
            ),
        )
    )
    result = collected.withColumns(
        {name: F.expr(sorted_median_sql(name)) for name in medians}
    )
    if oversized_groups is None:
        return result

    columns_sql = ", ".join(f"double({column})" for column in medians.values())
    values = oversized_groups.selectExpr(
        *keys, f"posexplode(array({columns_sql})) AS (_column, _value)"
    )
    column_medians = _compute_medians_with_sketch(
        values.filter("_value IS NOT NULL"), [*keys, "_column"]
    )
    pivoted_medians = column_medians.groupBy(*keys).agg(
        *(
            F.expr(f"max(IF(_column = {i}, _median, NULL)) AS {name}")
            for i, name in enumerate(medians)
        )
    )
    oversized_aggregates = (
        oversized_groups.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .drop("_rows")
    )
    return result.unionByName(
        null_safe_join(oversized_aggregates, pivoted_medians, keys, "left")
    )


def _compute_medians_with_sketch(values: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact ``_median`` of ``_value`` per key.

    Clamping values to bounds that contain the median leaves it unchanged. After clamping, a group has few
    enough distinct values that one window over their counts finds the middle values.
    """
    limit = max_group_rows(values.sparkSession)
    values_with_bounds = values.selectExpr(
        "*", "double('-inf') AS _low", "double('inf') AS _high"
    )
    while True:
        bounds = prepare_lookup_table(_narrow_median_bounds(values_with_bounds, keys))
        values_with_bounds = null_safe_join(values, bounds, keys)
        if bounds.filter(f"_most_inside > {limit}").isEmpty():
            break

    value_counts = values_with_bounds.groupBy(
        *keys, F.expr("least(greatest(_value, _low), _high) AS _value")
    ).count()
    window = Window.partitionBy(*keys)
    cumulative_counts = value_counts.withColumns(
        {
            "_through": F.sum("count").over(window.orderBy("_value")),
            "_total": F.sum("count").over(window),
        }
    )
    lower_median = F.expr("min(IF(2 * _through >= _total, _value, NULL))")
    upper_median = F.expr("min(IF(2 * _through > _total, _value, NULL))")
    return cumulative_counts.groupBy(*keys).agg(
        (lower_median / 2 + upper_median / 2).alias("_median")
    )


def _narrow_median_bounds(values_with_bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Tighten ``_low`` and ``_high`` to the quantiles one step outside the median ranks."""
    candidate_sql = "IF(_value > _low AND _value < _high, _value, NULL)"
    probabilities_sql = ", ".join(
        f"{step / _QUANTILE_STEPS}D" for step in range(_QUANTILE_STEPS + 1)
    )
    sketches = values_with_bounds.groupBy(*keys, "_low", "_high").agg(
        F.expr("count(*) AS _total"),
        F.expr("count_if(_value <= _low) AS _below"),
        F.expr(f"greatest(count({candidate_sql}), 1) AS _inside"),
        F.expr(
            f"percentile_approx({candidate_sql}, array({probabilities_sql}), {4 * _QUANTILE_STEPS}) AS _cuts"
        ),
    )

    def rank_to_step_sql(rank: str) -> str:
        return f"least(greatest(({rank} - _below) / _inside, 0), 1) * {_QUANTILE_STEPS}"

    low_step = f"int(floor({rank_to_step_sql('(_total - 1) DIV 2')})) - 1"
    high_step = f"int(ceil({rank_to_step_sql('_total DIV 2 + 1')})) + 1"
    return sketches.selectExpr(
        *keys,
        f"coalesce(get(_cuts, {low_step}), _low) AS _low",
        f"coalesce(get(_cuts, {high_step}), _high) AS _high",
        f"_inside * 5 DIV {_QUANTILE_STEPS} AS _most_inside",
    )
