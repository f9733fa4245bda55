import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mailmill.llm import queries, simhash
from mailmill.llm.bktree import Forest
from mailmill.sources.scratch import Workspace
from tests.llm.corpus import (
    fold,
    make_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    split_words,
    stored,
    with_conflicting_columns,
)


def fingerprint(text, size=4):
    words = split_words(fold(text))
    shingles = [
        words[start : start + size]
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def brute_force_groups(rows, size=4, max_bits=4):
    fingerprints = [fingerprint(text, size) for _, text in rows]
    groups = []
    for value in set(fingerprints):
        linked_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_bits for other in group)
        ]
        groups = [group for group in groups if group not in linked_groups] + [
            {value}.union(*linked_groups)
        ]
    group_ids = {value: n for n, group in enumerate(groups) for value in group}
    min_doc_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[group_ids[value]] = min(
                doc_id, min_doc_ids.get(group_ids[value], doc_id)
            )
    return sort_rows(
        (doc_id, value, min_doc_ids.get(group_ids[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def collect_simhash_groups(docs, **options):
    rows = simhash.near_duplicate_groups(docs, **options).collect()
    return sort_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in rows
    )


def make_near_duplicate_chain(n_docs):
    """Yield documents that each differ from the previous one by one word, so the first and last are dissimilar."""
    words = split_words(generate_text(400, 1))
    rng = random.Random(1)
    for doc_id in range(n_docs):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield 1000 - doc_id, " ".join(words)


@pytest.mark.parametrize("radius", [0, 4, 20])
def test_bk_tree_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = (
        rng.integers(-(2**63), 2**63, 20)[rng.integers(20, size=400)]
        ^ rng.integers(256, size=400) << 30
    )
    roots = np.arange(400) // 200 * 200
    batches = list(
        Forest.plant(fingerprints, roots).search(fingerprints, roots, radius)
    )
    is_match = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    ) & (roots[:, None] == roots)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
        zip(*np.nonzero(is_match))
    )


@pytest.mark.parametrize("n_prints", [10, 10**7, 10**11])
def test_fingerprints_within_radius_share_a_shard_at_any_corpus_size(n_prints):
    masks = simhash._shard_masks(n_prints, 4)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_groups_edge_case_rows_and_near_duplicate_chains(spark):
    rows = [
        *edge_case_rows(),
        *make_near_duplicate_chain(120),
        (2000, generate_text(60, 21).upper()),
    ]
    expected = brute_force_groups(rows)
    assert len({component for _, _, component in expected}) < len(rows) - 50
    assert (
        collect_simhash_groups(
            with_conflicting_columns(
                make_df(spark, rows), "fingerprint", "component_id", "shard"
            )
        )
        == expected
    )


def test_plans_for_oversized_shards_and_many_links_match_brute_force(
    spark, either_size
):
    rows = list(make_near_duplicate_chain(80))
    actual = collect_simhash_groups(
        make_df(spark, rows), shingle_words=2, max_bits=3, tree_size=4, task_links=5
    )
    assert actual == brute_force_groups(rows, size=2, max_bits=3)


def test_dense_near_duplicate_cluster_with_outliers_matches_brute_force(spark):
    words = split_words(generate_text(80, 2))
    rng = random.Random(2)
    edits = ((n, rng.randrange(len(words))) for n in range(600))
    rows = [
        (n, " ".join([*words[:pos], f"edit{n}", *words[pos + 1 :]])) for n, pos in edits
    ]
    expected = brute_force_groups(rows)
    assert 20 < len({component for _, _, component in expected}) < 300
    assert collect_simhash_groups(make_df(spark, rows), tree_size=8) == expected


def test_second_pass_searches_only_fingerprints_outside_largest_shard_component(spark):
    connected_rows = [(shard, value, 0) for shard in (1, 2) for value in range(40)]
    members = make_df(
        spark,
        [*connected_rows, (2, 64, 64), (2, -1, -1)],
        "shard long, fingerprint long, component long",
    )
    with Workspace(spark) as workspace:
        trees = simhash._build_unresolved_trees(members, 8, workspace)
        assert {row.shard for row in trees.collect()} == {2}
        assert [sorted(row.prints) for row in trees.filter("tree >= 0").collect()] == [
            [-1, 64]
        ]
        assert sort_rows(simhash._find_links_across_components(trees, 4).collect()) == [
            (64, 0)
        ]


def test_deduplication_keeps_first_row_per_group_with_all_columns(spark):
    rows = [
        (3, generate_text(99, 1)),
        (1, generate_text(99, 1)),
        (1, generate_text(99, 1)),
        (2, generate_text(99, 2)),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "copy", "first")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], rows[3], rows[4], rows[6]]
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_corpus(spark, archive):
    expected = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in stored(archive, "documents")]
    )
    assert sort_rows(queries.simhash_groups(spark, archive).collect()) == sort_rows(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    )


def test_deduplication_avoids_sort_and_shuffle_for_unique_ids(spark):
    docs = spark.createDataFrame(
        [(n, generate_text(60, n % 5)) for n in range(9)], "doc_id long, text string"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2, 3, 4]
