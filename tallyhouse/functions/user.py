"""Wrap Python functions as Spark user-defined functions (UDFs).

Use these for logic that built-in functions cannot express. Rows are always sent to Python in Arrow batches.
"""

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf, udf

ColumnFunction = Callable[..., Column]


def register_pickle_by_value(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def value_function(function: Callable, return_type: str) -> ColumnFunction:
    """Create an Arrow-optimized UDF from a function of one or more scalar values.

    For a struct return type, the function must return a tuple or a dict.
    """
    return udf(function, return_type, useArrow=True)


def batch_function(function: Callable, return_type: str) -> ColumnFunction:
    """Create a pandas UDF from a function of one or more pandas Series.

    For a struct return type, the function must return a pandas DataFrame.
    """
    return pandas_udf(function, return_type)


def register_sql_udf(spark: SparkSession, name: str, function: ColumnFunction) -> None:
    """Register a UDF under ``name`` for use in this session's SQL queries."""
    spark.udf.register(name, function)
