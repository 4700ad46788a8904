from collections import Counter
from importlib.resources import files
from random import Random

import duckdb
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    ignoring_case_and_spacing,
)
from tallyhouse.session import settings
from tallyhouse.sources.tables import table_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_largest_partition_share,
    collect_sorted_rows,
    get_sample_dir,
)


def test_job_matches_reference_sql(spark, any_size):
    connection = duckdb.connect()
    connection.read_parquet(
        table_path(get_sample_dir("sf0.01"), "documents")
    ).create_view("documents")
    expected = connection.sql(
        files("tallyhouse.llm").joinpath("sql/duplicate_documents.sql").read_text()
    )
    assert_same_rows(
        jobs.duplicate_documents(spark, get_sample_dir("sf0.01")),
        expected.to_arrow_table(),
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches_and_partitions(
    spark, as_if_large, keep, choose
):
    rng = Random(1)
    prefix = "the same long opening " * 10
    texts = [
        prefix + rng.choice(["hot", "hot", "warm", str(rng.randrange(300))])
        for _ in range(3000)
    ]
    ids_by_text = {
        text: [doc_id for doc_id, other in enumerate(texts) if other == text]
        for text in set(texts)
    }
    df = create_documents_df(spark, list(enumerate(texts)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        groups_df = find_duplicate_groups(df, keep=keep)
        deduplicated_df = drop_exact_duplicates(df, keep=keep)
    assert collect_sorted_rows(groups_df.drop("digest")) == [
        (
            doc_id,
            choose(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == choose(ids_by_text[text]),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        (choose(doc_ids), text) for text, doc_ids in ids_by_text.items()
    )
    assert get_largest_partition_share(groups_df) < 0.4


def test_keeps_long_texts_that_differ_only_in_suffix(spark):
    prefix = "word " * 400_000
    df = create_documents_df(
        spark, [(1, prefix + "a"), (2, prefix + "b"), (3, prefix + "a")]
    )
    assert collect_sorted_rows(drop_exact_duplicates(df), "doc_id") == [(1,), (2,)]


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    df = create_documents_df(
        spark, [(2, "Ärger  im\nHaus "), (3, "ärger im\xa0haus"), (4, "ärgerimhaus")]
    )
    deduplicated_df = drop_exact_duplicates(df, normalise=ignoring_case_and_spacing)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "Ärger  im\nHaus "),
        (4, "ärgerimhaus"),
    ]


def test_counts_and_deduplicates_edge_case_rows(spark):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    assert collect_sorted_rows(find_duplicate_groups(df).drop("digest")) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (-7, -7, 1, True),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (5, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
    ]
    rows = df.collect()
    assert Counter(drop_exact_duplicates(df).collect()) == Counter(
        rows[i] for i in (0, 2, 3, 4, 6, 7, 9, 10)
    )
