"""Shared test helpers for sample data, DuckDB, result comparison, Spark configuration and query plans."""

import io
import math
import os
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS, table_path

# Disable automatic broadcast joins and partition coalescing so small tables use the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_key(value: object) -> str:
    """Return a string sort key that tolerates small floating-point differences."""
    match value:
        case float():
            return f"{value + 0.0:.6g}"
        case dict():
            return _sort_key(list(value.values()))
        case list() | tuple():
            return f"[{','.join(map(_sort_key, value))}]"
    return repr(value)


def _values_match(left: object, right: object) -> bool:
    match left, right:
        case float(), float():
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        case dict(), dict():
            return left.keys() == right.keys() and all(
                _values_match(left[key], right[key]) for key in left
            )
        case list(), list():
            return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += map(node.children().apply, range(node.children().size()))
    return row_counts


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan without executing it."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = (
        df.withColumn("_partition", spark_partition_id())
        .toArrow()["_partition"]
        .to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def write_parquet(path: Path, rows: list[tuple], schema_ddl: str) -> None:
    """Write one Parquet file without a Spark job. Parsing the DDL schema requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
