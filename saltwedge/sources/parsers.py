"""Apply a Python file parser to a DataFrame of files, isolating failures per file."""

import logging
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from saltwedge.operators.frames import CleaningResult
from saltwedge.sources.folders import FILE_TOO_LARGE_ERROR
from saltwedge.storage.filesystem import task_filesystem
from saltwedge.storage.scratch import materialise_as_parquet

log = logging.getLogger(__name__)

FileParser = Callable[[str, bytes], Iterable[tuple]]

# Flush buffered rows to Spark once they reach this size in memory.
_BATCH_BYTES = 16 << 20


def select_file_contents(files_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``file_bytes`` and ``read_problem``, which defaults to null if missing."""
    problem_col = (
        "read_problem"
        if "read_problem" in files_df.columns
        else F.expr("string(NULL) AS read_problem")
    )
    return files_df.select(*columns, "file_bytes", problem_col)


def apply_parser(
    files_df: DataFrame,
    parser: FileParser,
    schema: str | StructType,
    path_column: str = "raw_file",
    seeks: bool = False,
) -> DataFrame:
    """Parse each file with ``parser(path, file_bytes)``, which must yield tuples in ``schema`` order.

    Each parsed row keeps the file's other columns and has a null ``problem``. A read error, parser error or
    schema mismatch produces a single row for that file, with ``problem`` set and the parsed fields null.
    With ``seeks``, the parser receives an open file instead of bytes when the file is too large to load.
    """
    row_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    row_type = to_arrow_type(row_schema)
    passthrough_schema = files_df.drop("file_bytes", "read_problem").schema

    def run_parser(path: str, content: bytes | None) -> list[tuple]:
        if content is not None or not seeks:
            return list(parser(path, content))
        filesystem, fs_path = task_filesystem(path)
        with filesystem.open_input_file(fs_path) as input_file:
            return list(parser(path, input_file))

    def parse_file(file_row: pa.RecordBatch) -> pa.RecordBatch:
        path, content, problem = (
            file_row[name][0].as_py()
            for name in (path_column, "file_bytes", "read_problem")
        )
        if seeks and problem and problem.startswith(FILE_TOO_LARGE_ERROR):
            problem = None
        try:
            rows = pa.array([None] if problem else run_parser(path, content), row_type)
        except MemoryError:
            # Running out of memory does not mean the file is invalid, so fail the task and let Spark retry it.
            raise
        except Exception as error:
            rows, problem = pa.nulls(1, row_type), f"{type(error).__name__}: {error}"
        passthrough = file_row.select(passthrough_schema.names).take(
            pa.repeat(0, len(rows))
        )
        columns = [
            *passthrough.columns,
            *rows.flatten(),
            pa.repeat(pa.scalar(problem, pa.string()), len(rows)),
        ]
        return pa.record_batch(
            columns, names=[*passthrough.schema.names, *row_schema.names, "problem"]
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row_index in range(batch.num_rows):
                buffer.append(parse_file(batch.slice(row_index, 1)))
                buffered_bytes += buffer[-1].get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    output_schema = StructType(
        [*passthrough_schema, *row_schema, StructField("problem", StringType())]
    )
    return select_file_contents(files_df, *passthrough_schema.names).mapInArrow(
        parse_batches, output_schema
    )


def split_rejected_files(
    parsed_df: DataFrame, path_column: str = "raw_file"
) -> CleaningResult:
    """Materialise the parser output once and split it into valid rows and files with a ``problem``."""
    observation = Observation()
    parsed_df = materialise_as_parquet(
        parsed_df.observe(observation, F.count("problem").alias("rejected"))
    )
    rejected_df = parsed_df.where("problem IS NOT NULL").select(path_column, "problem")
    if observation.get["rejected"]:
        log.warning("Some files were rejected; going on with the others")
    return CleaningResult(
        parsed_df.where("problem IS NULL").drop("problem"), rejected_df
    )
