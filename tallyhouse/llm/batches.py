"""Pass whole documents to Python workers in size-limited Arrow batches."""

import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnLike, as_column

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024 * 1024
_SPLIT_CHUNK_BYTES = 1024 * 1024
_WHITE_SPACE = re.compile(rb"\s|\Z")

Batches = Iterator[pa.RecordBatch]


def encode_utf8(text: ColumnLike) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    end = 0
    while end < len(text):
        start = end
        end = _WHITE_SPACE.search(text, end + _SPLIT_CHUNK_BYTES).end()
        yield text[start:end]


def iter_words(text: bytes) -> Iterator[bytes]:
    """Split text on ASCII whitespace in chunks, to avoid holding all words of a long document in memory."""
    return chain.from_iterable(map(bytes.split, _iter_chunks(text)))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured. Spark's default is suited to small rows."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition."""
    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_values(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``function`` to one column as an Arrow UDF, leaving the other columns in the JVM.

    The UDF is marked non-deterministic only to prevent the optimizer from re-evaluating it for every reference.
    """

    def apply(batch: pa.Array) -> pa.Array:
        return function(batch)

    limit_batch_bytes(spark)
    return arrow_udf(apply, return_type).asNondeterministic()(column)
