"""Small tables embedded in the query plan, for reports, settings and lookups of known, bounded size."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Unlike a parallelized list, it has a known size and no Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_literal_table(df: DataFrame) -> DataFrame:
    """Collect a DataFrame into a literal table. Use only when its row count does not grow with the input."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
