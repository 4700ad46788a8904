import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.sources.tables import table_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    get_largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def mixed(spark):
    """Create a skewed DataFrame: one source has half the rows, four share most of the rest, 300 have one row each."""
    source_expr = "case when id % 2 = 0 then 'hot' when id < 600 then string(id) when id % 10 > 1 then 's' || id % 10 end"
    return spark.range(6003).selectExpr("id as doc_id", f"{source_expr} as source")


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_are_stratified_by_source(mixed, any_size):
    rows = assign_shards(mixed.filter("doc_id >= 600"), 8).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    shard_counts = Counter((row.source, row.shard) for row in rows)
    prefix_counts = Counter((row.source, row.shard) for row in rows if row.slot < 100)
    for source, size in Counter(row.source for row in rows).items():
        assert all(
            abs(shard_counts[source, shard] - size / 8) <= 3 for shard in range(8)
        )
        assert all(
            abs(prefix_counts[source, shard] - 100 * size / len(rows)) <= 3
            for shard in range(8)
        )


def test_small_sources_are_spread_across_shards(mixed):
    shard_counts = (
        assign_shards(mixed, 8)
        .filter("doc_id < 600 and doc_id % 2 = 1")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert max(row["count"] for row in shard_counts) < 60


def test_order_depends_on_seed_but_not_partitioning(mixed):
    baseline = collect_sorted_rows(assign_shards(mixed, 5))
    assert (
        collect_sorted_rows(assign_shards(mixed.repartition(7), 5))
        == baseline
        != collect_sorted_rows(assign_shards(mixed, 5, seed=1))
    )


def test_large_source_or_shard_does_not_skew_partitions(mixed, as_if_large):
    assert get_largest_partition_share(assign_shards(mixed, 1)) < 0.25


@pytest.mark.parametrize("shards", [3, 20])
def test_assigns_slot_to_each_edge_case_row(spark, shards):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    rows = assign_shards(df, shards).collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, df.collect()))
    assert_shards_balanced_and_contiguous(rows, shards)


def test_job_computes_size_and_checksum_without_python_udfs(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, ""), (3, "é😀")]).write.parquet(
        table_path(tmp_path, "documents")
    )
    sharded_df = jobs.document_shards(spark, str(tmp_path))
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (1, 1, 0, "rows", None),
        (2, 1, 0, "rows", None),
        (3, 7, zlib.crc32("é😀".encode()), "rows", None),
    ]
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_writes_shards_in_slot_order(mixed, tmp_path, as_if_large):
    write_shards(assign_shards(mixed, 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(2001))
