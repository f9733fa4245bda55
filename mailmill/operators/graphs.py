"""Iterative graph algorithms over address links and reply chains, with no depth limit.

Each iteration is staged, which truncates lineage and limits recomputation after executor loss to one iteration.
All joins handle skew from high-degree vertices.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from mailmill.operators.joins import Lookup, join_skewed
from mailmill.operators.partitioning import held_by_key
from mailmill.sources.scratch import Workspace, stage

EDGES_PER_PARTITION = 20_000

# BFS levels are read as a union; beyond this many they are compacted into one table.
_MAX_UNION_INPUTS = 8


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `(address, component, component_size)` for an undirected graph of address pairs.

    A pair with one null endpoint adds a vertex without an edge. Each component is labelled with its
    smallest address. Each iteration merges every vertex into a nearby one with the lowest hash rank, so
    even a long chain shrinks by a constant factor (Bögeholz, Brand and Todor, 2020).
    """
    with Workspace(pairs.sparkSession) as workspace:
        pairs = workspace.stage(_to_undirected_edges(pairs.toDF("a", "b")))
        edges, merges = pairs.filter(col("a") != col("b")), []
        while not edges.isEmpty():
            seed = len(merges)
            merges.append(
                workspace.stage(
                    _find_merge_targets(
                        workspace.stage(_find_min_rank_neighbours(edges, seed)), seed
                    )
                )
            )
            edges = workspace.stage(_contract_edges(edges, merges[-1]))

        addresses = (
            pairs.select(explode(array("a", "b")).alias("address")).dropna().distinct()
        )
        labels = addresses.withColumn("label", col("address"))
        if merges:
            # Compose the mappings from smallest to largest to keep most of the joins small.
            final_labels = reduce(
                lambda acc, mapping: workspace.stage(_relabel(mapping, acc)),
                reversed(merges),
            )
            labels = _relabel(labels, final_labels)
        labels = stage(labels)
    components = labels.groupBy("label").agg(
        F.min("address").alias("component"), F.count("*").alias("component_size")
    )
    return join_skewed(labels, components, ["label"], spread_by=["address"]).drop(
        "label"
    )


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs. `least` and `greatest` skip nulls, so a single address becomes a self-loop."""
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _vertex_rank(vertex_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), vertex_col).alias("rank"), col(vertex_col).alias("vertex")
    )


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    bidirectional = edges.union(edges.select("b", "a")).toDF("address", "neighbour")
    return bidirectional.groupBy("address").agg(
        F.min(_vertex_rank("neighbour", seed))["vertex"].alias("neighbour")
    )


def _find_merge_targets(first: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its min-rank neighbour or that neighbour's min-rank neighbour, whichever ranks lower.

    Looking two hops ahead contracts a star graph in a single iteration.
    """
    two_hop = join_skewed(
        first, first.toDF("neighbour", "beyond"), ["neighbour"], spread_by=["address"]
    )
    target = least(_vertex_rank("neighbour", seed), _vertex_rank("beyond", seed))[
        "vertex"
    ]
    return two_hop.select("address", target.alias("label"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        edges = join_skewed(
            edges,
            merges.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_by=[other_endpoint],
        )
    return _to_undirected_edges(
        edges.filter(col("new_a") != col("new_b"))
        .select("new_a", "new_b")
        .toDF("a", "b")
    )


def _relabel(labels: DataFrame, merges: DataFrame) -> DataFrame:
    joined = join_skewed(
        labels, merges.toDF("label", "next"), ["label"], "left", spread_by=["address"]
    )
    return joined.select("address", coalesce("next", "label").alias("label"))


def compute_hop_distances(
    edges: DataFrame, start: str, links_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return `(address, hops, via)` for every address reachable from `start` over `(source, target)` edges.

    `via` is the smallest predecessor address on a shortest path. The breadth-first search runs until
    it finds no unvisited vertices. Edges are partitioned once, with hub (high-degree) vertices salted,
    so each iteration shuffles only the frontier to join them.
    """
    spark = edges.sparkSession
    start_cols = (
        lit(start).alias("address"),
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via"),
    )
    with Workspace(spark) as workspace:
        levels = [workspace.stage(spark.range(1, numPartitions=1).select(*start_cols))]
        edges = workspace.stage(edges.select("source", col("target").alias("address")))
        n_salts = ceil(F.count("*") / links_per_part).cast("int").alias("n_parts")
        hubs = Lookup(
            workspace.stage(edges.groupBy("source").agg(n_salts).filter("n_parts > 1")),
            "source",
        )
        salt = pmod(F.hash("address"), coalesce("n_parts", lit(1))).alias("part")
        salted_edges = hubs.join(edges, "left", spread_by=["address"]).select(
            "source", salt, "address"
        )
        with held_by_key(salted_edges, "source", "part") as salted_edges:
            for hops in count(1):
                visited = reduce(DataFrame.union, levels)
                level = workspace.stage(
                    _next_level(levels[-1], salted_edges, hubs, hops).join(
                        visited, "address", "left_anti"
                    )
                )
                if level.isEmpty():
                    return stage(visited)
                levels = (
                    [*levels, level]
                    if len(levels) < _MAX_UNION_INPUTS
                    else [workspace.stage(visited), level]
                )


def _next_level(
    level: DataFrame, salted_edges: DataFrame, hubs: Lookup, hops: int
) -> DataFrame:
    frontier = hubs.join(
        level.select(col("address").alias("source")), "left", spread_by=["source"]
    )
    frontier = frontier.select(
        "source", expr("explode(sequence(0, coalesce(n_parts, 1) - 1)) AS part")
    )
    outgoing = salted_edges.join(frontier, ["source", "part"], "left_semi")
    return outgoing.groupBy("address").agg(
        lit(hops).alias("hops"), F.min("source").alias("via")
    )


def find_thread_roots(replies: DataFrame) -> DataFrame:
    """Return `(message_id, parent_id, root_id, depth)` given one `(message_id, in_reply_to)` row per message.

    A reply to an unknown message is a root. Pointer jumping resolves a chain in log2(length)
    iterations. If an iteration resolves no messages, only cycles and the chains leading into them
    remain; those get a null root and depth.
    """
    with Workspace(replies.sparkSession) as workspace:
        pointers = workspace.stage(
            _init_ancestor_pointers(
                workspace.stage(replies.toDF("message_id", "ancestor"))
            )
        )
        n_unresolved, prev_unresolved = pointers.filter("not settled").count(), None
        while n_unresolved not in (0, prev_unresolved):
            pointers = workspace.stage(_jump_pointers(pointers))
            n_unresolved, prev_unresolved = (
                pointers.filter("not settled").count(),
                n_unresolved,
            )
        root_id = when(col("settled"), col("ancestor")).alias("root_id")
        depth = when(col("settled"), col("depth").cast("int")).alias("depth")
        return stage(pointers.select("message_id", "parent_id", root_id, depth))


def _init_ancestor_pointers(replies: DataFrame) -> DataFrame:
    """Point each message to an `ancestor` at distance `depth`. `settled` means it is known to be the root."""
    parents = replies.select(
        col("message_id").alias("ancestor"), col("message_id").alias("parent_id")
    )
    is_root = col("parent_id").isNull()
    return join_skewed(
        replies, parents, ["ancestor"], "left", spread_by=["message_id"]
    ).select(
        "message_id",
        "parent_id",
        coalesce("parent_id", "message_id").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved message's pointer to its ancestor's ancestor."""
    next_pointer = struct("ancestor", "depth", "settled").alias("next")
    ancestors = pointers.select(col("message_id").alias("ancestor"), next_pointer)
    updated = join_skewed(
        pointers.filter("not settled"),
        ancestors,
        ["ancestor"],
        spread_by=["message_id"],
    ).select(
        "message_id",
        "parent_id",
        "next.ancestor",
        col("depth") + col("next.depth"),
        "next.settled",
    )
    return pointers.filter("settled").union(updated)
