"""Tests for file I/O, text records, the catalog and JDBC. All test data is synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, when

from tallyhouse.errors import SPARK_ERRORS
from tallyhouse.session import settings
from tallyhouse.sources import files, text_records
from tallyhouse.sources.catalog import Database, build_table_inventory, run_sql
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.sinks import read_output_table, replace_table
from tallyhouse.sources.versions import list_previous_versions
from tallyhouse.staff import files as staff_files
from tests.support import assert_same_rows, collect_sorted_rows

HEADER = "id,name,email,department,salary,age,hire_date"
VALID_CSV_LINE = '1,"Quill, \\"Ada\\"",NULL,,50,30,2020-02-29'


def write_files(directory, contents: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in contents.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


@pytest.mark.parametrize("target", files.FORMATS)
def test_export_round_trip_preserves_values(spark, tmp_path, target):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('a ,"\\\n\r\t#é😀', k=rng.randrange(6)))
        for _ in range(1500)
    ]
    numbers = [0.1, -0.0, 1e-300, float("nan"), float("inf"), None]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 58, 999_999),
        None,
    ]
    rows = [
        (text, rng.choice(numbers), rng.choice(timestamps), text)
        for text in [*texts, None]
    ]
    df = create_literal_table(
        spark, rows, "first string, number double, moment timestamp_ntz, last string"
    )
    files.FORMATS[target].write(df, str(tmp_path / target))
    assert_same_rows(
        files.FORMATS[target].read(spark, str(tmp_path / target), df.schema), df
    )


def test_path_unsafe_partition_values_round_trip(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "a/b=c",
        "%20",
        "007",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
        "USA",
        "usa",
    ]
    df = create_literal_table(
        spark,
        [(value, row_id) for row_id, value in enumerate(values)],
        "country string, id int",
    )
    assert_same_rows(
        replace_table(df, str(tmp_path / "table"), ["country"], verify=True), df
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")).select("country", "id"), df
    )
    for row_id, value in enumerate(values):
        partition_df = read_output_table(spark, str(tmp_path / "table"), country=value)
        assert collect_sorted_rows(partition_df) == [(value, row_id)]
        scan = partition_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numPartitions").value() == 1


@pytest.mark.parametrize("partition_by", [(), ["part"]])
def test_task_failure_preserves_existing_table(spark, tmp_path, partition_by):
    df = spark.range(8, numPartitions=4).withColumn("part", col("id") % 2)
    path = str(tmp_path / "table")
    replace_table(df, path, partition_by)
    with pytest.raises(SPARK_ERRORS, match="DIVIDE_BY_ZERO"):
        replace_table(df.withColumn("id", expr("100 div (id - 7)")), path, partition_by)
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)
    assert list((tmp_path / "_versions" / "table").iterdir()) == []


def test_replace_table_supports_self_overwrite_and_keeps_previous_version(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    stored_df = replace_table(spark.range(3), path)
    assert collect_sorted_rows(replace_table(stored_df.filter("id > 0"), path)) == [
        (1,),
        (2,),
    ]
    [previous_version] = list_previous_versions(Folder(spark, path))
    assert spark.read.parquet(previous_version.path).count() == 3


def test_replace_interrupted_between_renames_keeps_old_rows_readable(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    original_rename = Folder.rename

    def interrupt_second_rename(source, target):
        if target.path == path:
            raise KeyboardInterrupt
        original_rename(source, target)

    replace_table(spark.range(3), path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", interrupt_second_rename)
        replace_table(spark.range(5), path)
    assert read_output_table(spark, path).count() == 3
    assert (
        replace_table(spark.range(5), path).count()
        == read_output_table(spark, path).count()
        == 5
    )


def test_rewrite_interrupted_between_renames_preserves_rows(spark, monkeypatch):
    database = Database.open(spark)
    original_rename = Database.rename

    def interrupt_second_rename(self, table, new_name):
        if new_name == "numbers":
            raise KeyboardInterrupt
        original_rename(self, table, new_name)

    spark.range(3).write.saveAsTable(database.qualified("numbers"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Database, "rename", interrupt_second_rename)
        database.rewrite("numbers", lambda df: df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(database.read("numbers")) == [(0,), (1,), (2,)]
    database.rewrite("numbers", lambda df: df.selectExpr("id + 1 AS id"))
    assert (database.table_names(), collect_sorted_rows(database.read("numbers"))) == (
        ["numbers"],
        [(1,), (2,), (3,)],
    )


def test_replace_table_drops_stale_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    df = spark.range(4).withColumn("part", col("id") % 2)
    path = str(tmp_path / "table")
    replace_table(df, path, ["part"])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert replace_table(df.filter("id < 0"), path, ["part"], verify=True).isEmpty()
    assert read_output_table(spark, path).isEmpty()


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(200_000, numPartitions=8).withColumn(
        "part", when(col("id") % 100 == 0, 1).otherwise(0)
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        replace_table(df, str(tmp_path), ["part"])
    assert len(list(tmp_path.glob("part=0/*.parquet"))) > 2
    assert len(list(tmp_path.glob("part=1/*.parquet"))) == 1


@pytest.mark.parametrize(("max_files", "most"), [(3, 3), (100, 20), (None, 1)])
def test_compaction_preserves_rows_and_source_files(spark, tmp_path, max_files, most):
    source = str(tmp_path / "small")
    target = str(tmp_path / "large")
    spark.range(200, numPartitions=20).write.parquet(source)
    assert_same_rows(
        files.compact(spark, source, target, max_files), spark.read.parquet(source)
    )
    assert files.get_file_stats(spark, source).first().file_count == 20
    assert files.get_file_stats(spark, target).first().file_count <= most
    with pytest.raises(AnalysisException, match="already exists"):
        files.compact(spark, source, source, max_files)


def test_ignore_and_error_save_modes_write_to_new_path(spark, tmp_path):
    for mode in ("ignore", "error"):
        assert (
            files.write_with_mode(spark.range(1), str(tmp_path / mode), mode)
            == files.WRITTEN
        )


@pytest.fixture
def office_files(tmp_path) -> str:
    malformed_csv = [HEADER, VALID_CSV_LINE, "2,Bo", "3,Cy,,,tbd,30,2020-01-01", ""]
    contents = {
        "faulty.csv": malformed_csv,
        "sound + 1.csv": [HEADER, VALID_CSV_LINE],
        "bare.csv": [HEADER],
        "notes.txt": ["x"],
    }
    return write_files(tmp_path / "files", contents)


def test_malformed_lines_are_detected_regardless_of_column_pruning(spark, office_files):
    records_df = text_records.read_delimited(
        spark, office_files, staff_files.RECORD_SCHEMA
    )
    assert text_records.get_valid_rows(records_df).count() == 2
    valid_row = (1, 'Quill, "Ada"', 50)
    assert collect_sorted_rows(records_df, "id", "name", "salary") == [
        valid_row,
        valid_row,
        (2, "Bo", None),
        (3, "Cy", None),
    ]


def test_strict_read_raises_on_malformed_line(spark, office_files):
    def read_strict(pattern: str):
        dialect = text_records.Dialect(file_pattern=pattern)
        records_df = text_records.read_delimited(
            spark, office_files, staff_files.RECORD_SCHEMA, dialect
        )
        return text_records.require_well_formed(records_df)

    assert read_strict("sound*").count() == 1
    with pytest.raises(text_records.MalformedLineError, match="faulty.csv"):
        read_strict("*.csv")


def test_csv_load_separates_valid_and_malformed_rows(spark, office_files, tmp_path):
    with pytest.raises(text_records.MalformedLineError):
        staff_files.load_csv_files(
            spark, office_files, output_dir=str(tmp_path), strict=True
        )
    assert not (tmp_path / "staff_staging").exists()

    staff_files.load_csv_files(spark, office_files, output_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "staff_staging")).count() == 2
    errors_df = spark.read.parquet(str(tmp_path / "staff_errors"))
    assert collect_sorted_rows(errors_df) == [
        ("faulty.csv", "2,Bo"),
        ("faulty.csv", "3,Cy,,,tbd,30,2020-01-01"),
    ]


def test_whole_file_load_rejects_all_rows_of_malformed_file(
    spark, office_files, tmp_path
):
    report_df = staff_files.load_whole_csv_files(
        spark, office_files, output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(report_df.drop("file_path")) == [
        ("bare.csv", "loaded", 0, 0),
        ("faulty.csv", "failed", 0, 0),
        ("sound + 1.csv", "loaded", 1, 50),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "staff_staging")), "file_name"
    ) == [("sound + 1.csv",)]


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_same_named_files_in_different_directories_are_validated_separately(
    spark, tmp_path, pattern
):
    write_files(tmp_path / "paris", {"staff.csv": [HEADER, VALID_CSV_LINE]})
    write_files(tmp_path / "rome", {"staff.csv": [HEADER, VALID_CSV_LINE, "2,Bo"]})
    assert collect_sorted_rows(
        staff_files.load_whole_csv_files(spark, f"{tmp_path}{pattern}")
    ) == [
        ("paris/staff.csv", "staff.csv", "loaded", 1, 50),
        ("rome/staff.csv", "staff.csv", "failed", 0, 0),
    ]


def test_rejects_dates_that_do_not_match_format(spark, tmp_path):
    malformed_lines = [
        f"{n},A,,,5,30,{date_str}"
        for n, date_str in enumerate(
            ["+12020-01-01", "-2020-01-01", "0000-01-01", "2020-1-1"]
        )
    ]
    psv_lines = [
        HEADER.replace(",", "|"),
        "1|A||HR|10|30|01/01/-2020",
        "2|B||HR|20|30|01/02/2020",
    ]
    input_dir = write_files(
        tmp_path, {"a.csv": [HEADER, *malformed_lines], "a.psv": psv_lines}
    )
    records_df = staff_files.load_csv_files(spark, input_dir)
    assert collect_sorted_rows(records_df, "id", "hire_date", "corrupt_record") == [
        (n, None, line) for n, line in enumerate(malformed_lines)
    ]
    assert collect_sorted_rows(
        staff_files.load_whole_csv_files(spark, input_dir), "status"
    ) == [("failed",)]
    assert collect_sorted_rows(staff_files.count_monthly_hires(spark, input_dir)) == [
        (date(2020, 2, 1), 1, 20)
    ]


def test_csv_load_preserves_field_characters_and_parses_quoted_null_token(
    spark, tmp_path
):
    lines = ['1, A\x1fB ,"NULL","","NULL",,', '"2",#\\x,,,,,', "\x1f"]
    records_df = staff_files.load_csv_files(
        spark, write_files(tmp_path, {"a.csv": [HEADER, *lines]})
    )
    assert collect_sorted_rows(
        records_df, "id", "name", "email", "department", "salary", "corrupt_record"
    ) == [
        (None, None, None, None, None, "\x1f"),
        (1, " A\x1fB ", None, "", None, None),
        (2, "#\\x", None, None, None, None),
    ]


def test_pipe_delimited_files_use_own_null_token_and_date_format(spark, tmp_path):
    lines = [
        HEADER.replace(",", "|"),
        "1|A||HR|10|30|31/01/2020",
        "2|B||HR|N/A|30|02/01/2020",
        "x|C||HR|9|30|N/A",
    ]
    hires_df = staff_files.count_monthly_hires(
        spark, write_files(tmp_path, {"a.psv": lines})
    )
    assert collect_sorted_rows(hires_df) == [(date(2020, 1, 1), 2, 10)]


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    header = "whole,part,day,word,blank"
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": [header, "1,2,2020-01-01,3,"],
            "b.csv": [header, "-4,.5,NULL,1e3,NULL"],
        },
    )
    type_families = [
        family
        for _, family in collect_sorted_rows(
            staff_files.infer_csv_types(spark, input_dir), "column_no", "type_family"
        )
    ]
    assert type_families == ["integer", "fraction", "date", "string", "string"]
    typed_df = text_records.read_with_inferred_schema(spark, input_dir)
    assert collect_sorted_rows(typed_df) == [
        (-4, 0.5, None, "1e3", None),
        (1, 2, date(2020, 1, 1), "3", None),
    ]


def test_loads_json_lines_with_explicit_and_inferred_schema(spark, tmp_path):
    lines = ['{"id": 1, "age": 30}', '{"id": 2, "age": 30.5}', '{"id": 3']
    input_dir = write_files(tmp_path, {"a.jsonl": lines})
    typed_df = staff_files.load_json_files(spark, input_dir)
    assert collect_sorted_rows(typed_df, "id", "age", "corrupt_record") == [
        (None, None, lines[2]),
        (1, 30, None),
        (2, None, lines[1]),
    ]
    inferred_df = staff_files.load_json_files(spark, input_dir, infer_schema=True)
    assert collect_sorted_rows(
        text_records.get_valid_rows(inferred_df), "id", "age"
    ) == [(1, 30), (2, 30.5)]


def test_inventory_continues_after_unreadable_table(spark, tmp_path):
    database = Database.open(spark)
    for name in ("sound", "damaged"):
        spark.range(3, numPartitions=1).write.parquet(str(tmp_path / name))
        database.register(name, str(tmp_path / name))
    next(tmp_path.glob("damaged/*.parquet")).write_text("no longer Parquet")
    spark.range(1).createOrReplaceTempView("passing_view")
    assert collect_sorted_rows(build_table_inventory(spark, {"shop": database})) == [
        ("shop", "damaged", 1, -1, "FAILED", 2, 2, 3),
        ("shop", "sound", 1, 3, "SUCCESS", 2, 2, 3),
    ]


@pytest.mark.parametrize(
    ("shared", "view"), [(False, "words"), (True, "global_temp.words")]
)
def test_parameter_binding_prevents_sql_injection(spark, shared, view):
    injection_payload = "' OR 1 = 1 --"
    views = {
        "words": create_literal_table(
            spark, [("plain",), (injection_payload,)], "word string"
        )
    }
    result_df = run_sql(
        spark,
        f"SELECT * FROM {view} WHERE word = :word",
        views,
        {"word": injection_payload},
        share_views=shared,
    )
    assert collect_sorted_rows(result_df) == [(injection_payload,)]
