import gzip
import hashlib
import io
import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from tallyhouse.errors import SPARK_ERRORS
from tallyhouse.llm import jobs, warc
from tallyhouse.llm.warc_records import (
    WarcFormatError,
    format_record,
    gzip_member,
    scan_records,
)
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import table_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, write_parquet

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_ENCODERS = {
    "plain": b"".join,
    "sized members": lambda records: b"".join(map(gzip_member, records)),
    "bare members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


def make_warc_record(
    record_type: str, uri: str | None, payload: bytes, status: int = 200
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": uri,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers,
        b"HTTP/1.1 %d X\r\nContent-Type: text/html\r\n\r\n%s" % (status, payload),
    )


@pytest.mark.parametrize("packing", WARC_ENCODERS)
@pytest.mark.parametrize("wanted", [range(6), range(0, 6, 2), range(1, 6, 2), ()])
def test_reads_any_subset_of_payloads(packing, wanted):
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        os.urandom(300_000),
        b"x" * 3_000_000,
        b"\x1f\x8b",
        os.urandom(900),
    ]
    archive = WARC_ENCODERS[packing](
        [
            make_warc_record("response", str(index), payload)
            for index, payload in enumerate(payloads)
        ]
    )
    uris = []
    for index, record in enumerate(scan_records(io.BytesIO(archive))):
        uris.append(record.headers["warc-target-uri"])
        if index in wanted:
            assert record.read_http_header() == (200, {"content-type": "text/html"})
            assert record.read_rest() == payloads[index]
    assert uris == list("012345")


def test_sized_members_are_valid_gzip():
    records = [
        make_warc_record("response", "a", b"one"),
        make_warc_record("response", "b", b"two"),
    ]
    assert gzip.decompress(WARC_ENCODERS["sized members"](records)) == b"".join(records)


@pytest.mark.parametrize("packing", WARC_ENCODERS)
def test_truncated_file_raises_format_error(packing):
    archive = WARC_ENCODERS[packing](
        [make_warc_record("response", "a", os.urandom(50_000))]
    )
    with pytest.raises(WarcFormatError, match="ends inside"):
        list(scan_records(io.BytesIO(archive[:-1000])))


def test_folded_and_repeated_headers_are_joined():
    archive = b"WARC/1.0\r\nwarc-type: metadata\r\nX: a\r\n\tb\r\nX: c\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [
        (record.headers["x"], record.read_rest())
        for record in scan_records(io.BytesIO(archive))
    ] == [("a b, c", b"hi")]


def test_skipped_payload_is_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the first payload, well past its header.
    corrupted = bytearray(
        gzip_member(make_warc_record("request", "skip", os.urandom(100_000)))
    )
    corrupted[50_000:50_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + gzip_member(make_warc_record("response", "keep", b"sound"))
    )
    responses_df = warc.read_warc(
        spark, str(tmp_path), where="record_type = 'response'"
    )
    assert collect_sorted_rows(responses_df, "payload") == [(b"sound",)]
    assert collect_sorted_rows(
        warc.read_warc(spark, str(tmp_path), ["target_uri"])
    ) == [("keep",), ("skip",)]
    with pytest.raises(SPARK_ERRORS, match=r"a\.warc\.gz"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_spark_filter_and_does_not_leak_between_reads(
    spark, tmp_path
):
    record_specs = [
        ("response", "https://a/1", 200),
        ("response", "http://b/22", 404),
        ("revisit", None, 200),
    ]
    for index, (record_type, uri, status) in enumerate(record_specs * 2):
        (tmp_path / f"{index}.warc").write_bytes(
            make_warc_record(record_type, uri, b"x" * index, status)
        )
    (tmp_path / "_unfinished.warc").write_bytes(b"no archive")
    unfiltered_df = warc.read_warc(spark, str(tmp_path), min_partitions=3)
    assert unfiltered_df.select(spark_partition_id()).distinct().count() >= 3
    for predicate in (
        "target_uri like 'https:%' and http_status < 400 and length(payload) > 0",
        "target_uri not in ('http://b/22', 'other') and record_type <> 'request'",
        "not target_uri <=> 'https://a/1' and content_length >= 46 and http_content_type like '%html'",
    ):
        pushdown_df = warc.read_warc(spark, str(tmp_path), where=predicate)
        assert (
            collect_sorted_rows(pushdown_df, "file")
            == collect_sorted_rows(unfiltered_df.filter(predicate), "file")
            != []
        )
    assert unfiltered_df.count() == 6


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost.")

    records_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "'resource' record_type", "string(id) record_id", "'2020' date"
    )
    warc.write_warc(
        records_df.mapInArrow(fail_once_after_last_batch, records_df.schema),
        str(tmp_path),
        file_bytes=500_000,
    )
    files = [
        io.BytesIO(path.read_bytes())
        for path in tmp_path.iterdir()
        if not path.name.startswith("_")
    ]
    record_ids = [
        int(record.headers["warc-record-id"])
        for file in files
        for record in scan_records(file)
    ]
    assert len(files) > 2
    assert sorted(record_ids) == list(range(30_000))


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    html_by_page_id = {
        9: large,
        4: large,
        6: large,
        1: small,
        2: small,
        3: None,
        5: "",
        7: large + " ",
    }
    pages = [
        (page_id, f"http://a/{page_id}", html)
        for page_id, html in html_by_page_id.items()
    ]
    write_parquet(Path(table_path(tmp_path, "pages")), pages, PAGE_SCHEMA)

    def build_expected_row(page_id: int) -> tuple:
        payload = (html_by_page_id[page_id] or "").encode()
        type_and_reference = ("revisit", 4) if page_id in (6, 9) else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    result_df = jobs.page_archive_round_trip(
        spark, str(tmp_path), output_dir=str(tmp_path / "with space")
    )
    assert collect_sorted_rows(result_df) == [
        build_expected_row(page_id) for page_id in sorted(html_by_page_id)
    ]
    archived_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "with space/archives").iterdir()
    )
    assert archived_bytes.count(large.encode()) == 2
    with pytest.raises(FileExistsError):
        jobs.page_archive_round_trip(
            spark, str(tmp_path), output_dir=str(tmp_path / "with space")
        )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    long_html = "<p>word</p>" * 500_000
    delimiter_html = "\r\n\r\nWARC/1.1\r\n\x00" * 10
    pages = [
        (1, None, long_html),
        (1, None, long_html),
        (None, "a\r\nWARC-Type: x", long_html),
        (2, "http://ü/", delimiter_html),
        (None,) * 3,
    ]
    warc.archive_pages(
        with_conflicting_columns(create_literal_table(spark, pages, PAGE_SCHEMA)),
        str(tmp_path),
    )
    assert collect_sorted_rows(warc.read_pages(spark, str(tmp_path))) == [
        (None, None, "response", None, b""),
        (None, "a%0D%0AWARC-Type: x", "revisit", 1, long_html.encode()),
        (1, None, "response", None, long_html.encode()),
        (1, None, "response", None, long_html.encode()),
        (2, "http://ü/", "response", None, delimiter_html.encode()),
    ]
