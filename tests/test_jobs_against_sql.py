"""Check every job that has a SQL equivalent against DuckDB on sample, edge-case and empty datasets.

Stage scheduling overhead dominates on tables this small, so the jobs for each dataset run concurrently.
"""

import pytest

from tallyhouse.cli import TABLE_JOBS
from tallyhouse.expected import SqlStatementRegistry
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.session import settings
from tallyhouse.warehouse.jobs import stage_order_items
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_duckdb_connection,
    get_physical_plan,
    get_sample_dir,
)

SQL_STATEMENTS = SqlStatementRegistry()
JOBS_WITH_SQL = [name for name in TABLE_JOBS if name in SQL_STATEMENTS]

# The edge-case ("awkward") dataset also exercises large-data plans and a time zone with daylight saving time.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "awkward": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


def starts_from_staging(job_name: str) -> bool:
    needs_raw = job_name.startswith(("stage_", "staging_")) or job_name in (
        "audit_layer_counts",
        "audit_customer_issues",
    )
    return "first_landed_" in SQL_STATEMENTS[job_name] and not needs_raw


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def failures(request, spark, tmp_path_factory) -> dict[str, Exception | None]:
    """Compare all selected jobs with DuckDB on one dataset. Edge-case runs read staging from a materialized warehouse."""
    dataset = request.param
    data_dir = (
        get_sample_dir("sf0.001")
        if dataset == "sample"
        else request.getfixturevalue(f"{dataset}_dir")
    )
    staging_dir = data_dir
    if dataset == "awkward":
        staging_dir = str(tmp_path_factory.mktemp("warehouse"))
        stage_order_items(spark, data_dir, output_dir=staging_dir)

    def check_job(job_name: str) -> Exception | None:
        try:
            result_df = TABLE_JOBS[job_name](
                spark, staging_dir if starts_from_staging(job_name) else data_dir
            )
            plan = get_physical_plan(result_df)
            assert "CartesianProduct" not in plan
            assert "NestedLoopJoin" not in plan
            assert_same_rows(
                result_df,
                create_duckdb_connection(data_dir)
                .sql(SQL_STATEMENTS[job_name])
                .to_arrow_table(),
            )
        except Exception as error:
            return error
        return None

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "failures" in item.fixturenames
    ]
    with settings(spark, SPARK_CONF_BY_DATASET[dataset]):
        return run_concurrently(spark, dict.fromkeys(selected_jobs), check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(failures, name):
    if failures[name] is not None:
        raise failures[name]
