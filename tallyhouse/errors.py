"""Shared exceptions and error handling helpers."""

from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised when a Spark query fails during planning or execution.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

Result = TypeVar("Result")


class VerificationError(RuntimeError):
    """Raised when the data read back from a table does not match what was written."""


def attempt(query: Callable[[], Result]) -> Result | Exception:
    """Run ``query`` and return its result or the Spark exception, so reports can continue after a failure."""
    try:
        return query()
    except SPARK_ERRORS as error:
        return error


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message for reporting, omitting Spark's query plans and stack traces."""
    return str(error).strip().partition("\n")[0]
