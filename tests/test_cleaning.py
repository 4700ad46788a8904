from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.cleaning.cleaner import Cleaner, quick_clean
from tallyhouse.cleaning.conversion import ConversionError
from tallyhouse.cleaning.missing import FillMethod, handle_missing
from tallyhouse.cleaning.outliers import Fences, compute_iqr_fences, remove_outliers
from tallyhouse.sources.literals import create_literal_table
from tests.support import collect_sorted_rows

NAN = float("nan")


@pytest.fixture
def people(spark):
    # Synthetic test data; these are not real people.
    rows = [
        (1, "  Ada  QUILL ", "ada@mail.example", None, 50.0),
        (2, "Bo", "bo@mail.example", 20, NAN),
        (3, None, "not an address", 30, 60.0),
        (4, "Bo", None, None, 70.0),
        (5, "Cy", "cy@mail.example", 70, 1000.0),
    ]
    return create_literal_table(
        spark, rows, "id int, name string, email string, age int, pay double"
    )


def create_numeric_df(spark, values):
    return create_literal_table(spark, [(value,) for value in values], "value double")


@pytest.mark.parametrize(
    ("method", "ages"),
    [
        (0, [0, 20, 30, 0, 70]),
        (FillMethod.MEAN, [40, 20, 30, 40, 70]),
        (FillMethod.MEDIAN, [30, 20, 30, 30, 70]),
        (FillMethod.MODE, [20, 20, 30, 20, 70]),
        (FillMethod.FORWARD, [None, 20, 30, 30, 70]),
        (FillMethod.BACKWARD, [20, 20, 30, 70, 70]),
        (FillMethod.DROP, [20, 30, 70]),
    ],
)
def test_fill_methods(people, method, ages):
    assert [
        age
        for _, age in collect_sorted_rows(
            handle_missing(people, {"age": method}, ["id"]), "id", "age"
        )
    ] == ages


def test_string_matching_fill_method_name_is_treated_as_literal(people):
    assert (
        handle_missing(people, {"name": "mode"}).filter("id = 3").first().name == "mode"
    )


def test_imputation_statistics_exclude_previously_dropped_rows(people):
    def get_imputed_pay(strategy: dict) -> float:
        return handle_missing(people, strategy).filter("id = 2").first().pay

    assert get_imputed_pay({"age": FillMethod.DROP, "pay": FillMethod.MEAN}) == 530
    assert get_imputed_pay({"pay": FillMethod.MEAN, "age": FillMethod.DROP}) == 295


def test_forward_fill_requires_order_columns(people):
    with pytest.raises(ValueError, match="needs an order"):
        handle_missing(people, {"age": FillMethod.FORWARD})


def test_iqr_filter_keeps_boundary_values(spark):
    df = create_numeric_df(spark, [-3, 0, 1, 2, 5, None, NAN])
    assert (
        compute_iqr_fences(df, "value")
        == compute_iqr_fences(df, "value", exact=False)
        == Fences(-3, 5)
    )
    assert remove_outliers(df, "value").count() == 5
    assert remove_outliers(df, "value", threshold=1).count() == 3


def test_zscore_filter_drops_rows_at_threshold_or_with_zero_variance(spark):
    assert collect_sorted_rows(
        remove_outliers(create_numeric_df(spark, [-1, 0, 1]), "value", "zscore", 1)
    ) == [(0,)]
    assert remove_outliers(
        create_numeric_df(spark, [4, 4, 4]), "value", "zscore"
    ).isEmpty()


def test_cleaner_reports_each_step_and_skips_unknown_columns(people):
    cleaner = (
        Cleaner(people, order=["id"])
        .validate_email("email")
        .remove_duplicates("name", keep="last")
        .handle_missing({"nickname": "none", "age": FillMethod.BACKWARD})
        .standardize_text(["name", "nickname"], case="title")
        .apply("age", lambda age: age * 12, "months")
        .drop_missing(["name", "email"])
    )
    assert collect_sorted_rows(cleaner.frame, "name", "months") == [
        ("Ada Quill", 360),
        ("Cy", 840),
    ]
    assert collect_sorted_rows(cleaner.report()) == [
        (0, "start", "the table as given", 5, 5),
        (1, "validate_email", "email: 2 invalid", 5, 5),
        (2, "remove_duplicates", "keep last by name", 4, 5),
        (3, "handle_missing", "nickname: no such column; age: backward", 4, 5),
        (4, "standardize_text", "name", 4, 5),
        (5, "apply", "age to months", 4, 6),
        (6, "drop_missing", "need all of name, email", 2, 6),
    ]


def test_cleaning_step_does_not_mutate_original_cleaner(people):
    original = Cleaner(people)
    original.drop_missing(at_least=5)
    assert (original.frame.count(), original.report().count()) == (5, 1)


def test_outliers_can_be_capped(spark):
    capped_df = (
        Cleaner(create_numeric_df(spark, [0, 1, 2, 3, 100, None]))
        .cap_outliers("value")
        .frame
    )
    assert collect_sorted_rows(capped_df) == [(None,), (0,), (1,), (2,), (3,), (6,)]


def test_invalid_cast_returns_null_unless_strict(spark):
    cleaner = Cleaner(
        create_literal_table(
            spark, [("7", "2024-02-29"), ("seven", "2024")], "number string, day string"
        )
    )
    target_types = {"number": "int", "day": "date", "absent": "int"}
    assert collect_sorted_rows(cleaner.convert_types(target_types).frame) == [
        (None, None),
        (7, date(2024, 2, 29)),
    ]
    with pytest.raises(ConversionError, match="1 in day to date, 1 in number to int"):
        cleaner.convert_types(target_types, strict=True)
    converted = Cleaner(cleaner.frame.filter(col("number") == "7")).convert_types(
        target_types, strict=True
    )
    assert converted.frame.dtypes == [("number", "int"), ("day", "date")]


def test_quick_clean_handles_arbitrary_schema(spark):
    rows = [("A  b", 1, None), ("A  b", 1, None), (None, None, True), ("c", 2, False)]
    df = create_literal_table(
        spark, rows, "`the.label` string, `unit count` int, flag boolean"
    )
    cleaned_df = quick_clean(df, text_columns="the.label").frame
    assert collect_sorted_rows(cleaned_df) == [
        ("a b", 1, None),
        ("a b", 1.5, True),
        ("c", 2, False),
    ]
