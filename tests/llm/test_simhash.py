import re
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from tallyhouse.llm import jobs, simhash
from tallyhouse.llm.batches import iter_words
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hamming import find_spanning_edges
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import table_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_shuffle_row_counts


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b",
        "One",
        "a B",
        "a b c d",
        "É\xa0é\x1cx y\x0cz w",
        "a b " * 20_000 + "c",
    ],
)
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.compute_fingerprint(text.encode()) == to_signed_int64(
        plain_fingerprint(text)
    )


@pytest.mark.parametrize(
    "text", [b"word\n " * 500_000, b"x" * 3_000_000 + b" y", b""], ids=len
)
def test_iter_words_matches_split_on_very_long_text(text):
    assert list(iter_words(text)) == text.split()


@pytest.mark.parametrize("radius", range(6))
def test_ball_hashing_components_match_brute_force(spark, radius):
    rng, values = Random(radius), {0, 1, -1, -(2**63)}
    for _ in range(150):
        value = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.choice([1, radius, radius, radius + 1])
            )
        )
        values |= {to_signed_int64(value), to_signed_int64(value ^ flip_mask)}
    edges = find_spanning_edges(
        create_literal_table(spark, [(value,) for value in values], "fingerprint long"),
        radius,
    ).collect()
    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, close_pairs
    )


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    cluster_df = spark.range(2**11).selectExpr("id * 32 as fingerprint")
    edges = find_spanning_edges(cluster_df, 3).collect()
    assert set(find_connected_components(range(0, 2**16, 32), edges).values()) == {0}
    assert len(edges) < 16 * 2**11


@pytest.mark.parametrize(("radius", "crowded_variants"), [(2, 8), (3, 0), (3, 200)])
def test_skewed_buckets_preserve_connectivity(
    spark, any_size, radius, crowded_variants
):
    rng, values = Random(radius), set()
    for centre in [rng.getrandbits(64)] * 100 + [
        rng.getrandbits(64) for _ in range(150)
    ]:
        bits = [
            rng.choice([0, 63]),
            *rng.sample(range(1, 63), rng.choice([radius - 1, radius])),
        ]
        values |= {
            to_signed_int64(centre),
            to_signed_int64(centre ^ sum(1 << bit for bit in bits)),
        }
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges_df = find_spanning_edges(fingerprints_df, radius, crowded_variants)
    assert "hashpartitioning(variant" in get_physical_plan(edges_df)
    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(
        values, edges_df.collect()
    ) == find_connected_components(values, close_pairs)


def test_fingerprints_with_same_xor_fold_are_shuffled_together(spark):
    rng = Random(7)
    # Identical 24-bit halves cancel in a 12-bit XOR fold, so these values fill several batches with the same fold key.
    same_fold_values = [half << 24 | half for half in rng.sample(range(2**24), 2500)]
    values = {
        *same_fold_values,
        *(value ^ 7 << rng.randrange(60) for value in same_fold_values[:50]),
    }
    edges_df = find_spanning_edges(
        create_literal_table(spark, [(value,) for value in values], "fingerprint long"),
        3,
    )
    assert max(get_shuffle_row_counts(edges_df)) <= len(values)
    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 3
    ]
    assert find_connected_components(
        values, edges_df.collect()
    ) == find_connected_components(values, close_pairs)


def test_finds_components_across_multiple_blocks(spark):
    rng = Random(5)
    edges = [
        *pairwise(range(120)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_literal_table(spark, edges, "a long, b long").repartition(8)
    actual = connected_components(edges_df, block_links=60).collect()
    assert find_connected_components(expected, actual) == expected
    assert len(actual) == len(expected)
    assert len({row.component for row in actual}) == len(set(expected.values()))


def test_job_matches_brute_force(spark, any_size, tmp_path):
    texts = [row["text"] for row in read_sample_rows("documents", "sf0.001")]
    texts += [f"{text} and {i}" for text in texts[:40] for i in range(3)] + texts[
        :1
    ] * 150
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        table_path(tmp_path, "documents")
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    close_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 3
    ]
    assert any(fingerprints[left] != fingerprints[right] for left, right in close_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, close_pairs
        ).items()
    ]
    assert (
        collect_sorted_rows(jobs.near_duplicate_documents(spark, str(tmp_path)))
        == expected
    )


def test_assigns_group_to_each_edge_case_row(spark):
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    without_id = [(None, None), (None, 1)]
    with_id = [(-7, -7), (1, 1), (2, 1), (3, 1), (4, 4), *[(5, 5)] * 3, (6, 6)]
    assert (
        collect_sorted_rows(groups_df, "doc_id", "component_id") == without_id + with_id
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = Random(6)
    text = generate_text(rng, 5000)
    other_text = generate_text(rng, 50)
    rows = [
        (8, text),
        (3, text.upper() + " more"),
        (None, text),
        (9, other_text),
        (9, other_text),
        (9, "else"),
        (None, "alone"),
    ]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        rows[1],
        rows[3],
        rows[5],
        rows[6],
    }
    assert deduplicated_df.count() == 4
