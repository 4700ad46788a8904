from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tallyhouse.cli import get_public_functions
from tallyhouse.llm import jobs
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.tables import table_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, write_parquet

JOBS = get_public_functions(jobs)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "pages": "page_id bigint, url string, html string",
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in schemas.items():
        write_parquet(Path(table_path(data_dir, name)), [], schema)
    return str(data_dir)


def test_each_stage_removes_only_targeted_data(spark):
    rng = Random(1)
    clean_rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    long_text = generate_text(rng, 6000)
    # The token is a fake credential for this test.
    text_with_secret = f'{generate_text(rng, 40)} token = "9f8e7d6c5b4a39281706f5e4" {generate_text(rng, 40)}'
    injected_rows = [
        (100, "1234 ###"),
        (101, None),
        (102, clean_rows[0][1]),
        (103, long_text),
        (104, long_text + " more"),
        (105, text_with_secret),
    ]

    df, removed_ids = create_documents_df(spark, clean_rows + injected_rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, df, ""))
        assert result_df.dtypes == df.dtypes
        removed_ids.append(
            [
                doc_id
                for doc_id, in collect_sorted_rows(
                    df.select("doc_id").subtract(result_df.select("doc_id"))
                )
            ]
        )
        df = result_df
    assert removed_ids == [[100, 101], [102], [104], []]
    expected = [
        *clean_rows,
        (103, long_text),
        (105, text_with_secret.replace("9f8e7d6c5b4a39281706f5e4", "[SECRET]")),
    ]
    assert collect_sorted_rows(df) == collect_sorted_rows(
        create_documents_df(spark, expected)
    )

    batches_df = corpus_pipeline.plan_batches(spark, df, "")
    assert collect_sorted_rows(
        batches_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(df, "doc_id")


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(corpus_pipeline.STAGES[:-1], [5, 8, 7, 11], strict=True)),
)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, stage, rows
):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    result_df = stage[1](spark, df, "")
    assert result_df.dtypes == df.dtypes
    actual = result_df.collect()
    assert len(actual) == rows
    assert set(actual) <= set(df.collect())


def test_task_retries_do_not_change_stage_results(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost.")

    rng = Random(2)
    samples = [
        (generate_text(rng, 30, language), language) for language in [*SYLLABLES] * 10
    ]
    baseline_df = create_documents_df(
        spark, [(doc_id, *sample) for doc_id, sample in enumerate(samples * 2)]
    ).coalesce(2)
    flaky_df = baseline_df.mapInArrow(fail_at_end_of_first_attempt, baseline_df.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert collect_sorted_rows(stage(spark, flaky_df, "")) == collect_sorted_rows(
            stage(spark, baseline_df, "")
        )


def test_plan_batches_handles_edge_case_rows(spark):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    batches_df = corpus_pipeline.plan_batches(spark, df, "")
    assert collect_sorted_rows(
        batches_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(df, "doc_id")


def test_pipeline_returns_no_batches_for_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).collect() == []
