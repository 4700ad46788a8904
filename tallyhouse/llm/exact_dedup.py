"""Find exact duplicate texts by sorting them and comparing adjacent rows byte for byte.

Range partitioning splits the rows evenly, and each task sorts one partition, spilling to disk if needed. The sort key
is the text prefix, a digest, the full content and the id. Partition boundaries use only the short parts of that key, so
their sample stays small regardless of text length, and they can fall between texts with a common prefix or inside a
large duplicate group. Equality is always decided by comparing the full texts.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    trim,
    unhex,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.batches import Batches, map_batches, encode_utf8
from tallyhouse.llm.rows import ROW_COLUMN, pack_columns, unpack_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import materialize

Normaliser = Callable[[Column], Column]

_PREFIX_BYTES = 64
_ID_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse runs of whitespace and trim it."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def _mark_duplicate_runs(batches: Batches) -> Batches:
    """Add a ``run`` id to each row of a sorted partition: the position of the first row with the same content.

    Only the partition's first and last rows keep their content, for comparison with adjacent partitions.
    """
    non_empty = (batch for batch in batches if batch.num_rows)
    batch, last_content, last_run = next(non_empty, None), None, -1
    while batch is not None:
        next_batch = next(non_empty, None)
        content = batch["content"]
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[content[0].as_py() != last_content], content_changed]
        )
        runs = np.maximum.accumulate(
            np.where(is_run_start, batch["position"].to_numpy(), last_run)
        )

        is_boundary = np.zeros(batch.num_rows, bool)
        is_boundary[0] = last_content is None
        is_boundary[-1] |= next_batch is None
        boundary_content = content.take(
            pa.array(np.arange(batch.num_rows), mask=~is_boundary)
        )
        yield batch.drop_columns("content").append_column(
            "content", boundary_content
        ).append_column("run", pa.array(runs))
        batch, last_content, last_run = next_batch, content[-1].as_py(), runs[-1]


def _sort_and_group_duplicates(
    documents: DataFrame,
    output_columns: Sequence[str],
    id_column: str,
    text_column: str,
    normalise: Normaliser,
    keep: str,
) -> DataFrame:
    """Return the packed output columns with each row's sort ``position`` and ``group``, its group's first position."""
    if keep not in _ID_ORDERS:
        raise ValueError(f"Keep the {' or the '.join(_ID_ORDERS)} id, not {keep!r}.")
    row = col(ROW_COLUMN)
    id_order = _ID_ORDERS[keep]("id")
    content = encode_utf8(normalise(coalesce(row[text_column].cast("string"), lit(""))))
    sorted_rows = (
        documents.select(
            pack_columns(list(dict.fromkeys([*output_columns, id_column, text_column])))
        )
        .select(
            ROW_COLUMN,
            substring(content, 1, _PREFIX_BYTES).alias("opening"),
            unhex(sha2(content, 256)).alias("digest"),
            row[id_column].alias("id"),
            spark_partition_id().alias(
                "origin"
            ),  # Lets fully identical rows be split across partitions.
        )
        .repartitionByRange("opening", "digest", id_order, "origin")
        .withColumns(
            {
                "content": content,
                ROW_COLUMN: struct(*[row[name].alias(name) for name in output_columns]),
            }
        )
        .sortWithinPartitions("opening", "digest", "content", id_order)
        .select(
            ROW_COLUMN,
            "id",
            "digest",
            monotonically_increasing_id().alias("position"),
            "content",
        )
    )
    fields = [StructField(field.name, field.dataType) for field in sorted_rows.schema]
    runs = materialize(
        map_batches(
            sorted_rows,
            _mark_duplicate_runs,
            StructType([*fields, StructField("run", LongType())]),
        )
    )

    # A run at a partition boundary may continue in the next partition. There are at most two such runs per partition.
    boundary_runs = (
        runs.filter(col("content").isNotNull())
        .select(
            "run", F.min("run").over(Window.partitionBy("content")).alias("first_run")
        )
        .distinct()
    )
    return runs.join(broadcast(boundary_runs), "run", "left").select(
        ROW_COLUMN,
        "id",
        "digest",
        "position",
        coalesce("first_run", "run").alias("group"),
    )


def find_duplicate_groups(
    documents: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: str = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``keep_id``, ``group_size``, ``kept`` flag and the ``digest`` of its normalised text.

    In each duplicate group, the row with the ``smallest`` or ``largest`` id is kept. A null text equals an empty one,
    and long texts are compared in full. A null id is kept only if its group has no other id. Identical rows are all
    counted, and exactly one row per group is kept. Other columns are ignored, and empty input returns no rows.
    """
    rows = _sort_and_group_duplicates(
        documents, [id_column], id_column, text_column, normalise, keep
    )
    groups = rows.groupBy("group").agg(
        min_by("id", "position").alias("keep_id"), count("*").alias("copies")
    )
    members = lookup_join(
        rows,
        materialize(groups.filter("copies > 1")),
        "group",
        "left",
        spread_by="position",
    )
    return unpack_columns(
        members,
        {
            "keep_id": coalesce("keep_id", "id"),
            "group_size": coalesce("copies", lit(1)),
            "kept": col("position") == col("group"),
            "digest": col("digest"),
        },
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: Normaliser = unchanged,
    keep: str = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` keeps, with all columns unchanged. Texts are shuffled once."""
    rows = _sort_and_group_duplicates(
        documents, documents.columns, id_column, text_column, normalise, keep
    )
    return unpack_columns(rows.filter(col("position") == col("group")))
