import numpy as np
import pytest
from pyspark.sql import functions as F

from saltwedge.llm.training import bounded_sample, minimise_with_adam


@pytest.mark.parametrize("rows", [0, 30, 50_000])
def test_bounded_sample_returns_rows_with_lowest_hashes(spark, rows):
    df = spark.range(rows)
    assert bounded_sample(df.repartition(7), 40, "id").collect() == df.orderBy(
        F.xxhash64("id")
    ).take(40)


def test_adam_converges_on_quadratic_loss():
    weights = {"x": np.zeros(2)}
    minimise_with_adam(
        weights, lambda: {"x": 2 * (weights["x"] - [3, -1])}, steps=300, rate=0.1
    )
    assert weights["x"] == pytest.approx([3, -1], abs=1e-3)
