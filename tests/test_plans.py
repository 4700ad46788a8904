"""Tests for scratch storage, task retries, concurrent jobs, column pruning and predicate pushdown."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize, release_scratch, new_scratch_path
from tallyhouse.shop import jobs as shop
from tallyhouse.sources.sinks import replace_table
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_dir


@pytest.fixture
def checkpoint_setting(spark, monkeypatch):
    """Pretend that the session was started with the given ``spark.checkpoint.dir``."""

    def mock_checkpoint_dir(path: str | None) -> None:
        original_get = spark.conf.get
        conf_key = "spark.checkpoint.dir"
        monkeypatch.setattr(
            spark.conf,
            "get",
            lambda key, *args: path if key == conf_key else original_get(key, *args),
        )
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)

    return mock_checkpoint_dir


def test_scratch_uses_checkpoint_dir_and_releases_only_its_own_files(
    spark, checkpoint_setting, tmp_path
):
    checkpoint_setting(str(tmp_path))
    (tmp_path / "of_another_job").mkdir()
    assert materialize(spark.range(3)).count() == 3
    assert any(tmp_path.rglob("*.parquet"))
    release_scratch(spark)
    assert [entry.name for entry in tmp_path.iterdir()] == ["of_another_job"]


def test_scratch_path_requires_checkpoint_dir_on_cluster(
    spark, checkpoint_setting, monkeypatch
):
    checkpoint_setting(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "step")


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")

    flaky_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert replace_table(flaky_df, str(tmp_path), verify=True).count() == 100
    assert collect_sorted_rows(
        number_rows(flaky_df, [desc("id")]), "id", "position"
    ) == [(n, 100 - n) for n in range(100)]


def test_concurrent_jobs_preserve_order_and_propagate_errors(spark):
    assert list(
        run_concurrently(
            spark, [3, 1, 2], lambda num_rows: spark.range(num_rows).count()
        ).values()
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [1, 0], lambda divisor: 1 / divisor)


def test_report_prunes_columns_and_pushes_down_filters(spark):
    plan = get_physical_plan(shop.revenue_growth_yoy(spark, get_sample_dir("sf0.001")))
    assert (
        "ReadSchema: struct<order_date:string,country:string,amount:double,status:string>"
        in plan
    )
    assert "EqualNullSafe(status,completed)" in plan.partition("PushedFilters:")[2]


def test_pagination_avoids_global_sort(spark):
    plan = get_physical_plan(shop.order_search_page(spark, get_sample_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_small_catalog_lookup_does_not_shuffle_orders(spark):
    plan = get_physical_plan(
        shop.order_cheaper_products(spark, get_sample_dir("sf0.001"))
    )
    assert "Exchange" not in plan.partition("===== Subqueries =====")[0]
