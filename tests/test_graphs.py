"""Tests comparing the graph algorithms with in-memory reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailmill.operators import graphs
from mailmill.operators import pagerank as pagerank_module
from mailmill.operators.pagerank import pagerank
from mailmill.queries import people, raw_mail
from tests import stdlib_mail
from tests.support import (
    address,
    assert_same_rows,
    make_df,
    collect_as_dict,
    get_physical_plan,
    recipients,
    stored,
)

EDGES_SCHEMA = "source string, target string, weight bigint"


def reference_pagerank(edges: list[tuple]) -> dict[str, float]:
    index = {
        name: i
        for i, name in enumerate({vertex for edge in edges for vertex in edge[:2]})
    }
    transitions = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions.T,
        np.full(len(index), 0.15 / len(index)),
    )
    return dict(zip(index, scores))


def reference_components(edges: list[tuple]) -> list[tuple]:
    components = {vertex: {vertex} for edge in edges for vertex in edge if vertex}
    for a, b in edges:
        if a and b and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    ]


def reference_hops(edges: list[tuple], start: str) -> list[tuple]:
    visited, frontier, hops = {start: (0, None)}, {start}, 0
    while frontier:
        hops, predecessors = hops + 1, defaultdict(list)
        for source, target, _ in edges:
            if source in frontier and target not in visited:
                predecessors[target].append(source)
        visited.update(
            {target: (hops, min(sources)) for target, sources in predecessors.items()}
        )
        frontier = set(predecessors)
    return [(vertex, *path_info) for vertex, path_info in visited.items()]


def reference_roots(replies: dict) -> list[tuple]:
    parents = {
        message_id: parent if parent in replies else None
        for message_id, parent in replies.items()
    }
    rows = []
    for message_id in parents:
        current, depth = message_id, 0
        while parents[current] and depth <= len(parents):
            current, depth = parents[current], depth + 1
        rows.append(
            (
                message_id,
                parents[message_id],
                *((None, None) if parents[current] else (current, depth)),
            )
        )
    return rows


def build_archive_edges(archive: str) -> list[tuple]:
    edge_counts = Counter(
        (address(row["sender"]), to)
        for row in stored(archive, "emails")
        for to in recipients(row)
    )
    return [
        (source, target, n)
        for (source, target), n in edge_counts.items()
        if source and source != target
    ]


@pytest.fixture(scope="module")
def awkward_links() -> list[tuple]:
    """Return weighted edges forming a hub, a long chain, dangling vertices and cycles with no outgoing edges."""
    rng = random.Random(3)
    edges = {("hub", f"p{n}") for n in range(60)} | {
        (f"p{n}", "hub") for n in range(0, 60, 3)
    }
    edges |= {(f"p{rng.randrange(60)}", f"q{rng.randrange(30)}") for _ in range(50)}
    edges |= {("p1", "c0"), *((f"c{n}", f"c{n + 1}") for n in range(11))}
    edges |= {
        ("x", "y"),
        ("y", "x"),
        ("q1", "r0"),
        *((f"r{n}", f"r{(n + 1) % 5}") for n in range(5)),
    }
    return [(source, target, rng.randint(1, 9)) for source, target in sorted(edges)]


def assert_close_scores(scores_df, edges):
    scores = collect_as_dict(scores_df, "address", "score")
    expected = reference_pagerank(edges)
    assert scores.keys() == expected.keys()
    assert sum(abs(scores[vertex] - expected[vertex]) for vertex in scores) < 1e-9


def test_pagerank_with_hub_split_across_tasks(spark, awkward_links, as_if_huge):
    assert_close_scores(
        pagerank(make_df(spark, awkward_links, EDGES_SCHEMA), links_per_part=7),
        awkward_links,
    )


def test_pagerank_converges_on_single_edge_graph(spark):
    assert_close_scores(
        pagerank(make_df(spark, [("a", "b", 1)], EDGES_SCHEMA)), [("a", "b", 1)]
    )


def test_archive_pagerank_matches_reference(spark, archive):
    assert_close_scores(
        people.correspondent_pagerank(spark, archive), build_archive_edges(archive)
    )


def test_components_with_long_chains_and_isolated_vertices(
    spark, awkward_links, either_size
):
    edges = [edge[:2] for edge in awkward_links] + [
        (f"n{n:03}", f"n{n + 1:03}") for n in range(200)
    ]
    edges += [
        ("alone", None),
        (None, "unheard"),
        ("self", "self"),
        (None, None),
        ("x", "y"),
        ("Z", "é"),
    ]
    assert_same_rows(
        graphs.connected_components(make_df(spark, edges, "a string, b string")),
        reference_components(edges),
    )


@pytest.mark.parametrize("name", ["archive", "odd_archive"])
def test_archive_components_match_reference(spark, request, name):
    archive = request.getfixturevalue(name)
    spam_ids = {row["id"] for row in stored(archive, "email_spam") if row["is_spam"]}
    emails = [row for row in stored(archive, "emails") if row["id"] not in spam_ids]
    edges = [
        (address(row["sender"]), to)
        for row in emails
        for to in recipients(row) or [None]
    ]
    assert_same_rows(
        people.correspondent_components(spark, archive), reference_components(edges)
    )


def test_hop_distances_have_no_depth_limit(spark, awkward_links, either_size):
    assert_same_rows(
        graphs.compute_hop_distances(make_df(spark, awkward_links, EDGES_SCHEMA), "p3"),
        reference_hops(awkward_links, "p3"),
    )


def test_archive_hop_distances_match_reference(spark, archive):
    assert_same_rows(
        people.hops_from_sender(spark, archive),
        reference_hops(build_archive_edges(archive), people.EXAMPLE_START_ADDRESS),
    )
    assert_same_rows(
        people.hops_from_sender(spark, archive, "nobody"), [("nobody", 0, None)]
    )


def test_thread_roots_with_cycles_and_skewed_parent(spark, either_size):
    replies = {f"c{n}": f"c{n - 1}" for n in range(70)} | {
        f"fan{n}": "c3" for n in range(100)
    }
    replies |= {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "root": None,
        "blank": "",
    }
    roots_df = graphs.find_thread_roots(
        make_df(spark, list(replies.items()), "id string, parent string")
    )
    assert_same_rows(roots_df, reference_roots(replies))


def test_archive_thread_roots_match_reference(spark, archive):
    files = sorted(
        stored(archive, "mail_files"),
        key=lambda file: file["filepath"].encode(),
        reverse=True,
    )
    header_maps = (stdlib_mail.headers(file["content"]) for file in files)
    replies = {
        fields["message-id"]: fields.get("in-reply-to")
        for fields in header_maps
        if fields.get("message-id")
    }
    assert_same_rows(
        raw_mail.reply_chain_roots(spark, archive), reference_roots(replies)
    )


@pytest.mark.parametrize(
    "query",
    [
        people.correspondent_pagerank,
        people.correspondent_components,
        raw_mail.reply_chain_roots,
    ],
)
def test_empty_archive_returns_empty_result(spark, empty_archive, query):
    assert query(spark, empty_archive).isEmpty()


@pytest.mark.parametrize(
    "module, step", [(graphs, "_next_level"), (pagerank_module, "_push_residual")]
)
def test_iteration_does_not_shuffle_edges(spark, as_if_huge, monkeypatch, module, step):
    original, plans = getattr(module, step), []

    def capture_plan(*args):
        result = original(*args)
        plans.append(get_physical_plan(result).splitlines())
        return result

    monkeypatch.setattr(module, step, capture_plan)
    edges_df = make_df(
        spark,
        [("hub", f"v{n}", 1) for n in range(9)] + [("v8", "end", 1)],
        EDGES_SCHEMA,
    )
    if module is graphs:
        assert (
            collect_as_dict(
                graphs.compute_hop_distances(edges_df, "hub", links_per_part=2),
                "address",
                "hops",
            )["end"]
            == 2
        )
    else:
        pagerank(edges_df, links_per_part=2)
    scan_index = next(
        i for i, line in enumerate(plans[0]) if "InMemoryTableScan" in line
    )
    join_index = max(i for i in range(scan_index) if "Join" in plans[0][i])
    assert not any("Exchange" in line for line in plans[0][join_index:scan_index])
