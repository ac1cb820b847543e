"""Table partitioning: by year if the table has a time column, then by hash bucket."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.functions.values import quoted

# A table's bucket count doubles when the average rows per bucket, across all years, exceeds this threshold.
BUCKET_ROWS_SETTING = "spark.saltwedge.bucketRows"
DEFAULT_BUCKET_ROWS = 4_000_000
# Cap the bucket count to keep commit files small. Beyond this limit, buckets grow in size instead.
MAX_BUCKETS = 4096


@dataclass(frozen=True)
class BucketLayout:
    """Buckets rows by a hash of the ``bucket_by`` columns, truncating the ``time`` column (if any) to its date.

    This co-locates a station's samples for one day, while spreading a high-volume station across all buckets.
    """

    bucket_by: list[str]
    time: str | None
    sort_by: list[str]
    buckets: int = 1

    def levels(self) -> dict[str, Column]:
        """Return the partition column expressions, keyed by name."""
        hash_args = ", ".join(
            f"date({quoted(name)})" if name == self.time else quoted(name)
            for name in self.bucket_by
        )
        year_expr = (
            {"partition_year": f"coalesce(string(year({quoted(self.time)})), 'none')"}
            if self.time
            else {}
        )
        partition_exprs = year_expr | {
            "partition_bucket": f"pmod(xxhash64({hash_args}), {self.buckets})"
        }
        return {name: F.expr(sql) for name, sql in partition_exprs.items()}

    def partition(self) -> Column:
        """Return each row's partition path, such as ``partition_year=2020/partition_bucket=3``."""
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), value)
                for name, value in self.levels().items()
            ),
        )

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Collect the row count per partition. The result has at most ``MAX_BUCKETS`` entries per year."""
        return dict(df.groupBy(self.partition()).count().collect())


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the smallest power-of-two bucket count that fits ``row_count`` rows, capped at ``MAX_BUCKETS``."""
    min_buckets = -(
        -row_count // int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    )
    return min(1 << max(min_buckets - 1, 0).bit_length(), MAX_BUCKETS)
