"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

A single tree over the whole corpus would prune poorly and be too large to build or broadcast, so the
64 bits are split into blocks. Two fingerprints within Hamming distance k differ in at most k blocks
and match on all others, so some combination of blocks puts them in the same shard (Manku, Jain and
Das Sarma, 2007). Building one tree per shard therefore misses no links.

An oversized shard is split into trees of bounded size. Such shards consist largely of near-duplicates,
so the links within those trees already merge most of a shard into one component, whose members need not
be compared again. The trees are then broadcast and queried only with fingerprints outside that component.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from mailmill.llm.arrays import (
    TokenizedTexts,
    bounds,
    run_start_mask,
    range_parent_indices,
    concat_ranges,
)
from mailmill.llm.bktree import Forest
from mailmill.llm.tasks import (
    KeyAlignedBatcher,
    struct_excluding,
    apply_text_kernel,
    with_struct_fields,
)
from mailmill.operators.graphs import connected_components
from mailmill.operators.joins import Lookup, join_skewed
from mailmill.operators.partitioning import get_shuffle_parallelism
from mailmill.sources.scratch import Workspace, stage

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_TARGET_SHARD_SIZE = 64
_FOREST_NODES = 1 << 15
_LINKS_SCHEMA = "a long, b long"
_TREES_SCHEMA = "shard long, tree long, components array<long>, prints array<long>, edges array<long>, children array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    tree_size: int = 2048,
    task_links: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicate documents, returning only `(doc_id, fingerprint, component_id)` for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    over half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words is one shingle;
    a null text or one with no words has fingerprint 0 and is linked like any other. Fingerprints are
    linked if their Hamming distance is at most `max_bits`, and `component_id` is the smallest id in the
    connected component. Duplicate rows are preserved. A row with a null id can connect other rows but
    never supplies the `component_id`. Empty input gives empty output. A task loads a long text in full,
    using up to 40 times its size in memory.

    `tree_size` and `task_links` limit task memory and don't affect the result.
    """
    if shingle_words < 1 or not 0 <= max_bits < 64:
        raise ValueError(
            "a shingle needs a word, and the radius must be between 0 and 63 bits"
        )
    simhash = apply_text_kernel(
        partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )
    fingerprints = stage(
        with_struct_fields(docs.select("doc_id", "text"), simhash).drop("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        distinct = workspace.stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        links = workspace.stage(
            _find_links(distinct, max_bits, tree_size, task_links, workspace)
        )
        members = _with_component(
            distinct, workspace.stage(_connected_components(links, task_links))
        )
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labelled = join_skewed(
            members, component_ids, ["component"], spread_by=["fingerprint"]
        )
        labelled = stage(labelled.select("fingerprint", "component_id"))
    clustered = join_skewed(
        fingerprints, labelled, ["fingerprint"], spread_by=["doc_id"]
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, with all its columns.

    Rows that share an id are kept or dropped together, and rows with a null id are kept, but both are
    deduplicated on id and text. Only those rows are ever sorted, and the rest avoid a shuffle as long
    as the ids to drop are few enough to broadcast.
    """
    by_id = near_duplicate_groups(docs, shingle_words, max_bits).groupBy("doc_id")
    is_duplicate = coalesce(F.max("component_id") < col("doc_id"), lit(False))
    is_shared = (count("*") > 1) | col("doc_id").isNull()
    flagged_ids = stage(
        by_id.agg(is_duplicate.alias("later"), is_shared.alias("shared")).filter(
            "later or shared"
        )
    )
    rows = docs.select("doc_id", "text", struct_excluding(docs).alias("row"))
    rows_with_id = rows.filter("doc_id is not null")
    shared_ids = flagged_ids.filter("not later")
    deduped = rows_with_id.join(flagged_ids, "doc_id", "left_anti")
    if not shared_ids.isEmpty():
        candidates = rows_with_id.join(shared_ids, "doc_id", "left_semi").union(
            rows.filter("doc_id is null")
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", "text").orderBy("doc_id")
        )
        deduped = deduped.union(
            candidates.withColumn("copy", row_number).filter("copy = 1").drop("copy")
        )
    return deduped.select("row.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    words = TokenizedTexts(texts, fold_case=True)
    # Normalise to one space after each word, so that every shingle is a contiguous slice.
    normalised = words.data.copy()
    keep_mask = words.kinds > 0
    normalised[words.ends], keep_mask[words.ends] = ord(" "), True
    buffer = normalised[keep_mask].tobytes()
    offsets = bounds(words.ends - words.starts + 1)

    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    doc_idx = range_parent_indices(n_shingles)
    ends = (
        offsets[np.minimum(first_word + shingle_words, words.bounds[doc_idx + 1])] - 1
    )
    hashes = (
        xxh64_intdigest(buffer[start:end], _SEED)
        for start, end in zip(offsets[first_word].tolist(), ends.tolist())
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_word)).view(np.uint8).reshape(-1, 8)
    )

    histograms = (
        np.bincount(doc_idx * 256 + column, minlength=256 * len(texts))
        for column in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return {"fingerprint": bits.view("<i8").ravel()}


def _shard_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Return a shard key bitmask for each combination of blocks, using the fewest blocks that keep shards small."""
    n_blocks, max_blocks = max_bits + 1, min(2 * max_bits + 1, 64)
    while n_blocks < max_blocks and n_fingerprints > _TARGET_SHARD_SIZE * 2 ** (
        64 * (n_blocks - max_bits) / n_blocks
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, n_blocks - max_bits)
    ]


def _find_links(
    distinct: DataFrame,
    max_bits: int,
    tree_size: int,
    task_links: int,
    workspace: Workspace,
) -> DataFrame:
    """Return enough fingerprint pairs to connect each component, without enumerating every matching pair."""
    masks = _shard_masks(distinct.count(), max_bits)
    shard_keys = [
        xxhash64(lit(i), col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    entries = distinct.select("fingerprint", explode(array(*shard_keys)).alias("shard"))
    hot_shards = workspace.stage(
        entries.groupBy("shard").count().filter(col("count") > tree_size)
    )
    if hot_shards.isEmpty():
        return _find_links_within_shards(entries.repartition("shard"), max_bits)
    entries = Lookup(hot_shards, "shard").join(
        entries, "left", spread_by=["fingerprint"]
    )
    salted = entries.withColumn(
        "shard", xxhash64("shard", _assign_tree(coalesce("count", lit(1)), tree_size))
    )
    # Full trees are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    salted = salted.select("shard", "fingerprint").repartition(
        get_shuffle_parallelism(distinct.sparkSession), "shard"
    )
    components = workspace.stage(
        _connected_components(
            workspace.stage(_find_links_within_shards(salted, max_bits)), task_links
        )
    )
    members = workspace.stage(
        _with_component(
            entries.filter(col("count").isNotNull()).drop("count"), components
        )
    )
    trees = workspace.stage(_build_unresolved_trees(members, tree_size, workspace))
    return components.toDF("a", "b").union(
        _find_links_across_components(trees, max_bits)
    )


def _assign_tree(n_fingerprints: Column, tree_size: int) -> Column:
    """Assign a zero-based tree index. The hash includes the shard, so a fingerprint's neighbours vary by shard."""
    return pmod(xxhash64("fingerprint", "shard"), ceil(n_fingerprints / tree_size))


def _with_component(fingerprints: DataFrame, components: DataFrame) -> DataFrame:
    joined = fingerprints.join(components, "fingerprint", "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _find_links_within_shards(entries: DataFrame, max_bits: int) -> DataFrame:
    """Find links using one BK-tree per shard. `entries` must be partitioned by `shard`."""

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = batch["fingerprint"].to_numpy()
        is_start = run_start_mask(batch["shard"].to_numpy())
        roots = np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
        return _spanning_links(
            fingerprints,
            Forest.plant(fingerprints, roots).search(fingerprints, roots, max_bits),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batcher = KeyAlignedBatcher("shard", _FOREST_NODES)
        for batch in batches:
            yield from map(search_batch, batcher.add(batch))
        yield from map(search_batch, batcher.rest())

    return entries.sortWithinPartitions("shard").mapInArrow(
        search_partition, _LINKS_SCHEMA
    )


def _build_unresolved_trees(
    members: DataFrame, tree_size: int, workspace: Workspace
) -> DataFrame:
    """Build trees for shards with multiple components. Trees of a shard's largest component get negative indices."""
    sizes = members.groupBy("shard", "component").count()
    largest = F.max(struct("count", "component")).alias("largest")
    shards = sizes.groupBy("shard").agg(
        largest, (F.sum("count") - F.max("count")).alias("n_others")
    )
    members = Lookup(workspace.stage(shards.filter("n_others > 0")), "shard").join(
        members, spread_by=["fingerprint"]
    )
    tree_in_largest = _assign_tree(col("largest.count"), tree_size)
    tree_in_others = _assign_tree(col("n_others"), tree_size)
    tree_idx = when(
        col("component") == col("largest.component"), -1 - tree_in_largest
    ).otherwise(tree_in_others)
    assignments = members.select(
        "shard", tree_idx.alias("tree"), "fingerprint", "component"
    )
    return assignments.groupBy("shard", "tree").applyInArrow(_build_tree, _TREES_SCHEMA)


def _build_tree(entries: pa.Table) -> pa.Table:
    fingerprints = entries["fingerprint"].to_numpy()
    tree = Forest.plant(fingerprints, np.zeros(len(fingerprints), np.int64))
    columns = {"components": entries["component"].to_numpy(), **tree._asdict()}
    arrays = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in columns.items()
    }
    return pa.table(
        {"shard": entries["shard"][:1], "tree": entries["tree"][:1], **arrays}
    )


def _find_links_across_components(trees: DataFrame, max_bits: int) -> DataFrame:
    """Find links between components.

    The fingerprints of each tree with a non-negative index probe that tree and all lower-indexed trees in its shard.
    """
    columns = "probes", "probe_components", "components", *Forest._fields

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                probes, probe_labels, node_labels, *arrays = (
                    batch[name][row].values.to_numpy() for name in columns
                )
                matches = Forest(*arrays).search(
                    probes, np.zeros(len(probes), np.int64), max_bits
                )
                components, vertices = np.unique(
                    np.concatenate((probe_labels, node_labels)), return_inverse=True
                )
                pairs = (
                    (vertices[probe], vertices[len(probes) + node])
                    for probe, node in matches
                )
                yield _spanning_links(components, pairs)

    probes = trees.filter("tree >= 0").select("shard", "tree", "prints", "components")
    probes = probes.toDF("shard", "part", "probes", "probe_components")
    probes = probes.repartition(
        get_shuffle_parallelism(trees.sparkSession), "shard", "part"
    )
    # Lookup broadcasts the trees after checking their size, and replicates them with a join if they are too large.
    pairs = (
        Lookup(trees, "shard").join(probes, spread_by=["part"]).filter("tree <= part")
    )
    return pairs.select(*columns).mapInArrow(search_partition, _LINKS_SCHEMA).distinct()


def _find_component_roots(
    n_vertices: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each vertex to the smallest vertex in its component, using union-find."""
    parents = np.arange(n_vertices)
    for left, right in pairs:
        while (is_disjoint := parents[left] != parents[right]).any():
            left = parents[left[is_disjoint]]
            right = parents[right[is_disjoint]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
    return parents


def _spanning_links(
    fingerprints: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Link each fingerprint to its component's root, giving at most one link each however many pairs match."""
    roots = fingerprints[_find_component_roots(len(fingerprints), pairs)]
    return pa.record_batch(
        {"a": fingerprints[fingerprints != roots], "b": roots[fingerprints != roots]}
    )


def _connected_components(links: DataFrame, task_links: int) -> DataFrame:
    """Return `(fingerprint, component)` for the linked fingerprints. Component roots may be omitted."""

    def merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack((batch["a"].to_numpy(), batch["b"].to_numpy()))
            for batch in batches
        ]
        if endpoints:
            fingerprints, vertices = np.unique(
                np.hstack(endpoints), return_inverse=True
            )
            yield _spanning_links(fingerprints, [vertices.reshape(2, -1)])

    if links.count() <= task_links:
        return (
            links.coalesce(1)
            .mapInArrow(merge_links, _LINKS_SCHEMA)
            .toDF("fingerprint", "component")
        )
    return connected_components(links).select(
        col("address").alias("fingerprint"), "component"
    )
