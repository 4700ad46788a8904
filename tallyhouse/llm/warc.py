"""Read and write WARC files, and archive pages with payload deduplication."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    create_map,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.batches import limit_batch_bytes, encode_utf8
from tallyhouse.llm.warc_source import COLUMNS, WarcDataSource, build_schema_ddl
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.folders import Folder

MIN_REVISIT_BYTES = 100

_PAGE_ID_FIELD = "Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` in the session and enable filter pushdown for Python data sources.

    Spark 4.1 caches the last filters pushed down to a loaded Python source and applies them to every later use of
    that DataFrame. Load once per filter, or use ``read_warc``, whose result is safe to reuse.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    limit_batch_bytes(spark)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read the records of one archive, or of all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates in ``where`` on the file, the named header fields, and the HTTP status and content type are pushed down,
    so the payloads of rejected records are skipped. All payloads are skipped if ``columns`` omits ``payload``. Missing
    fields are null, and ``headers`` contains every field, keyed by lowercase name. An empty directory returns no rows;
    a corrupt file fails the query with an error that names the file.
    """
    register_warc(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    records = spark.read.load(
        Folder(spark, path).absolute_path(),
        "warc",
        build_schema_ddl(columns),
        **options,
    )
    # The non-deterministic filter is a pushdown barrier, so downstream filters never reach this scan.
    return records.filter(where).filter(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append WARC files to a directory from rows with some or all of the ``read_warc`` columns.

    A row with an ``http_status`` gets an HTTP response header before its payload.
    """
    register_warc(records.sparkSession)
    records.write.save(
        Folder(records.sparkSession, path).absolute_path(), "warc", "append", **options
    )


def _record_id(id_column: str, date: str) -> Column:
    """Build a name-based UUID so that a revisit can reference its response without a lookup."""
    hex_digest = md5(concat_ws(" ", lit(date), col(id_column).cast("string"), "digest"))
    return regexp_replace(
        hex_digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page, with its UTF-8 encoded HTML as the payload, dated ``captured_at`` (default: now).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a ``response``,
    and the others become ``revisit`` records that reference it and have no payload. Only digests are grouped to find
    the duplicates.

    Null HTML becomes an empty payload, and long payloads are not truncated. The field for a null id or URL is omitted,
    and control characters in URLs are percent-encoded. Pages without an id are never referenced. Duplicate rows are
    each written with the same record type. Other columns are ignored, and empty input produces an empty directory.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        as_column(id_column).alias("page_id"),
        as_column(url_column).cast("string").alias("url"),
        encode_utf8(html_column).alias("payload"),
        sha2(encode_utf8(html_column), 256).alias("digest"),
    )
    digests = materialize(
        payloads.select("page_id", "digest", length("payload").alias("size"))
    )
    eligible = digests.filter(col("size") >= min_revisit_bytes)
    duplicates = eligible.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = materialize(duplicates.filter("copies > 1").drop("copies"))
    joined = lookup_join(
        payloads,
        duplicates,
        "digest",
        "left",
        spread_by="page_id",
        count_keys_in=digests,
    )

    is_revisit = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("page_id")
    )
    records = joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", date).alias("record_id"),
        lit(date).alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id("first_id", date)).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        create_map(lit(_PAGE_ID_FIELD), col("page_id").cast("string")).alias("headers"),
        lit(200).alias("http_status"),
        lit("text/html; charset=utf-8").alias("http_content_type"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_pages(
    spark: SparkSession, path: str, content: Column | None = None
) -> DataFrame:
    """Read ``archive_pages`` output as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    ``content`` is an expression over the ``payload`` column and defaults to the full payload. A revisit takes its
    content from the response it references, and ``refers_to`` is that response's page id. Both are null if the
    response is missing.
    """
    page_columns = [
        col("headers")[_PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]

    def read_records(record_type: str, *columns: str) -> DataFrame:
        predicate = col("record_type") == record_type
        return read_warc(
            spark, path, ["record_type", "headers", "target_uri", *columns], predicate
        )

    content = (col("payload") if content is None else content).alias("content")
    responses = materialize(
        read_records("response", "record_id", "payload").select(
            *page_columns, "record_id", content
        )
    )
    revisits = materialize(
        read_records("revisit", "refers_to").select(
            *page_columns, col("refers_to").alias("record_id")
        )
    )

    referenced = responses.join(
        revisits.select("record_id").distinct(), "record_id", "semi"
    )
    originals = referenced.select(
        "record_id", col("page_id").alias("refers_to"), "content"
    )
    resolved = lookup_join(
        revisits,
        materialize(originals.dropDuplicates(["record_id"])),
        "record_id",
        "left",
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "content")
