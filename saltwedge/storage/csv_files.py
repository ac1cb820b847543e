"""Export tables as CSV for spreadsheet users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from saltwedge.functions.values import quoted


def write_csv(df: DataFrame, output_dir: str, *partition_by: str) -> None:
    """Write CSV to a directory that must not exist yet, preserving whitespace and encoding nested columns as JSON."""
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    serialised_df = df.withColumns(
        {name: F.to_json(quoted(name)) for name in nested_columns}
    )
    serialised_df.write.partitionBy(*partition_by).csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
