"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Generate signatures: subsets for small sets, inverted index entries for large sets (:mod:`jaccard_signatures`).
3. Pick the first set with each signature as its leader. Similar sets therefore share a leader,
   and sets with too little prefix overlap with any other set are pruned.
4. If a leader's sets exceed one block, group those close to their consensus set into a core. They are
   guaranteed to be pairwise similar, so their links are counted without comparison. If link counts are not
   needed, a core is larger: all sets already connected by comparisons within random blocks.
5. Verify all remaining pairs under each leader in tiles (block pairs) of bounded size by scanning inverted
   lists. A tile emits one link and a count per set, never the individual pairs.
6. Compute connected components from the links.

Only step 5 is superlinear: its cost is the size of a near-duplicate cluster times its number of non-core sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wellcast.llm.components import connected_components
from wellcast.llm.corpus import (
    filter_by_keys,
    row_key,
    unique_column_name,
    text_or_empty,
)
from wellcast.llm.jaccard_signatures import (
    JaccardThreshold,
    choose_boundary,
    profile_sets,
    build_signatures,
)
from wellcast.llm.shingles import (
    Shingler,
    majority_elements,
    is_in_core,
    iter_overlap_counts,
    iter_similar_sets,
)
from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.storage import checkpoint, scratch_tables

# Each set counts as at least this many shingles when sizing blocks, which also bounds the number of sets per tile.
_MIN_LOAD = 250
# A set assigned to two random blocks connects them, and a few such sets connect all blocks of a large cluster.
_RANDOM_BLOCKING_ROUNDS = 2


def link_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    boundary: int | None = None,
    block_shingles: int = 400_000,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``key`` and ``keeper`` for each document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    ``component_id`` is the smallest id in the connected component. ``keeper`` is that document's key, or null
    for a document without links. Text that is null or has no words has no shingles and no links. Repeated rows
    count as ordinary duplicates. Null ids are included, but ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but sets already known to be
    connected are not compared again, so the cost of a connected near-duplicate cluster is linear in its size.

    ``boundary`` (chosen by estimated cost by default) and ``block_shingles`` (the block size; a task compares
    two blocks at a time) affect performance only, never the result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = JaccardThreshold(min_percent)
    shingler = Shingler(shingle_words)
    texts = docs.select(row_key("text").alias("key"), text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        profiles = materialize(
            profile_sets(texts, shingler, threshold).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        sets = materialize(_distinct_sets(profiles))
        duplicates = materialize(profiles.select("node").join(sets, "node", "anti"))
        prefixes = profiles.join(broadcast_if_small(duplicates, 16), "node", "anti")
        boundary = boundary or choose_boundary(sets, threshold)
        candidate_sets = materialize(
            _select_candidate_sets(
                _find_signature_leaders(prefixes, boundary, threshold),
                sets,
                boundary,
                threshold,
            )
        )
        candidates = materialize(_with_texts(candidate_sets, texts))
        find_cores = _find_clique_cores if count_links else _find_connected_cores
        cores = materialize(find_cores(candidates, shingler, threshold, block_shingles))
        candidates_with_cores = candidates.join(
            broadcast_if_small(cores.select("node", "core"), 32), "node", "left"
        )
        tile_rows = seat_in_tiles(candidates_with_cores, block_shingles)
        links = materialize(
            _compare_tiles(tile_rows, shingler, threshold).union(
                _count_core_links(cores)
            )
        )

        groups = broadcast_if_small(
            materialize(_build_duplicate_groups(sets, links)), 128
        )
        count_cols = (
            [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
        )
        output_cols = [
            coalesce("keeper", "key")["doc_id"].alias("component_id"),
            *count_cols,
            "key",
            "keeper",
        ]
        return checkpoint(
            profiles.join(groups, "digest", "left").select(
                "key.doc_id", "n_shingles", *output_cols
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep the row with the smallest id in each :func:`link_near_duplicates` component, with all its columns."""
    linked = link_near_duplicates(docs, count_links=False, **settings).filter(
        "keeper IS NOT NULL"
    )
    key = row_key("text")
    key_col = unique_column_name(docs, "key")
    canonical_docs = filter_by_keys(
        docs, key, linked.filter("key <=> keeper").select("key"), "semi"
    )
    deduplicated = (
        canonical_docs.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
    )
    return filter_by_keys(docs, key, linked.select("key"), "anti").union(deduplicated)


def _min_key(key: str) -> Column:
    """Return the key with the smallest ``doc_id`` in a group, ordering nulls last."""
    return F.min(struct(col(key)["doc_id"].isNull(), col(key).alias("key")))["key"]


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, returning a representative ``node``, the minimum ``key`` and ``n_copies``."""
    by_set = profiles.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "list_entries"
    )
    return by_set.agg(
        F.min("node").alias("node"),
        _min_key("key").alias("key"),
        count("*").alias("n_copies"),
    )


def _find_signature_leaders(
    prefixes: DataFrame, boundary: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return a (``node``, ``leader``) row for each signature that a set shares with another set.

    Rare signatures have short inverted lists, so one shuffle and a window are enough. A frequent signature
    may occur in most sets, so its leader is aggregated and joined back to avoid a skewed window.
    """
    rare, frequent = (
        prefixes.select(
            "node",
            explode(build_signatures(boundary, threshold, is_frequent)).alias(
                "signature"
            ),
        )
        for is_frequent in (False, True)
    )
    bounds = {"leader": F.min("node"), "last": F.max("node")}
    rare_postings = rare.withColumns(
        {
            name: expr.over(Window.partitionBy("signature"))
            for name, expr in bounds.items()
        }
    )
    frequent_bounds = checkpoint(
        frequent.groupBy("signature").agg(
            *[expr.alias(name) for name, expr in bounds.items()]
        )
    )
    frequent_postings = frequent.join(
        broadcast_if_small(frequent_bounds, 48), "signature"
    )
    return (
        rare_postings.unionByName(frequent_postings)
        .filter("leader < last")
        .select("node", "leader")
    )


def _select_candidate_sets(
    node_leaders: DataFrame, sets: DataFrame, boundary: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return the sets that may have a link, each with the ``leaders`` under which to compare it.

    Two similar sets share a known minimum number of signatures. If each prunes fewer than half that number, at
    least one remains, so a set can skip leaders that it matches on only a few incidental shingles.
    """
    min_overlap = when(col("n_shingles") < boundary, 1).otherwise(
        threshold.shared(col("n_shingles"))
    )
    node_window = Window.partitionBy("node")
    running_count = F.sum("count").over(node_window.orderBy("count", desc("leader")))
    return (
        node_leaders.groupBy("node", "leader")
        .count()
        .join(sets, "node")
        .withColumn(
            "is_needed",
            (F.sum("count").over(node_window) >= min_overlap)
            & (2 * running_count >= min_overlap),
        )
        .filter("is_needed")
        .groupBy("node", "key", "n_shingles", "n_copies")
        .agg(sort_array(collect_list("leader")).alias("leaders"))
    )


def _with_texts(candidate_sets: DataFrame, texts: DataFrame) -> DataFrame:
    node_texts = texts.join(
        broadcast_if_small(candidate_sets.select("key", "node"), 64), "key"
    ).select("node", "text")
    return node_texts.dropDuplicates(["node"]).join(candidate_sets.drop("key"), "node")


def _load() -> Column:
    return F.sum(greatest("n_shingles", lit(_MIN_LOAD)))


def _find_clique_cores(
    candidates: DataFrame,
    shingler: Shingler,
    threshold: JaccardThreshold,
    block_shingles: int,
) -> DataFrame:
    """Return ``node``, ``n_copies`` and ``core`` for each set in a clique of pairwise similar sets.

    Each block of a leader's sets computes its own consensus set, whose hash is the core id. Blocks therefore need
    no coordination: they almost always agree, and when they do not, their sets fall back to normal comparison.
    """

    def find_block_core(block: pa.Table) -> pa.Table:
        sets = [shingler(text) for text in block["text"].to_pylist()]
        consensus = majority_elements(sets)
        members = block.select(["node", "n_copies"]).filter(
            [is_in_core(shingles, consensus, threshold.percent) for shingles in sets]
        )
        return members.append_column(
            "core",
            pa.array(
                [xxhash.xxh3_64_intdigest(consensus) >> 1] * len(members), pa.int64()
            ),
        )

    with_leader = candidates.withColumn("leader", col("leaders")[0])
    sizes = with_leader.groupBy("leader").agg(
        ceil(_load() / block_shingles).alias("n_blocks")
    )
    large_group_rows = with_leader.join(
        broadcast_if_small(checkpoint(sizes.filter("n_blocks > 1")), 32), "leader"
    )
    blocks = large_group_rows.select(
        "leader",
        pmod(xxhash64("node"), "n_blocks").alias("block"),
        "node",
        "n_copies",
        "text",
    )
    return blocks.groupBy("leader", "block").applyInArrow(
        find_block_core, "node long, n_copies long, core long"
    )


def _find_connected_cores(
    candidates: DataFrame,
    shingler: Shingler,
    threshold: JaccardThreshold,
    block_shingles: int,
) -> DataFrame:
    """Like :func:`_find_clique_cores`, but a ``core`` only has to be connected and ``n_copies`` is always 1."""
    links = _compare_tiles(
        assign_to_random_blocks(candidates, block_shingles), shingler, threshold
    )
    roots = connected_components(links.select("node", "lowest"))
    return roots.selectExpr(
        "explode(array(node, root)) AS node", "1L AS n_copies", "root AS core"
    ).distinct()


def assign_to_random_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set of a large leader group to two random single-block tiles, in :func:`seat_in_tiles` format."""
    with_leader = candidates.withColumn("leader", explode("leaders"))
    sizes = with_leader.groupBy("leader").agg(
        ceil(_load() / block_shingles).alias("n_blocks")
    )
    large_groups = checkpoint(sizes.filter(col("n_blocks") > _RANDOM_BLOCKING_ROUNDS))
    block = col("deal") * col("n_blocks") + pmod(
        xxhash64("node", "leader", "deal"), "n_blocks"
    )
    default_cols = {
        "core": lit(None).cast("long"),
        "earlier_leaders": array().cast("array<long>"),
    }
    return (
        with_leader.join(broadcast_if_small(large_groups, 32), "leader")
        .withColumn("deal", explode(lit(list(range(_RANDOM_BLOCKING_ROUNDS)))))
        .select(
            "leader",
            *[block.alias(name) for name in ("low", "high", "block")],
            "node",
            "n_copies",
            "text",
        )
        .withColumns(default_cols)
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    """Return each ``node`` with its core's minimum node and ``n_links``, the document count of the other core sets."""
    totals = checkpoint(
        cores.groupBy("core").agg(
            F.min("node").alias("lowest"), F.sum("n_copies").alias("n_all")
        )
    )
    with_totals = cores.join(broadcast_if_small(totals, 48), "core")
    return with_totals.selectExpr("node", "lowest", "n_all - n_copies AS n_links")


def seat_in_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign sets to comparison tiles, returning one row per set and tile (``leader``, ``low``, ``high``).

    Each leader's sets are hash-partitioned into blocks, and a tile pairs a block with itself or another block.
    Sets in the leader's largest ``core`` get dedicated blocks, which are paired only with the remaining blocks.
    """
    with_leader = candidates.select(
        "*", posexplode("leaders").alias("n_earlier", "leader")
    )
    core_stats = with_leader.groupBy("leader", "core").agg(
        count("*").alias("n"), _load().alias("load")
    )
    largest_core = F.max(when(col("core").isNotNull(), struct("load", "core")))
    largest_core_load = coalesce(largest_core["load"], lit(0))
    sizes = core_stats.groupBy("leader").agg(
        F.sum("n").alias("n"),
        largest_core["core"].alias("largest_core"),
        ceil(largest_core_load / block_shingles).alias("n_settled"),
        ceil((F.sum("load") - largest_core_load) / block_shingles).alias("n_loose"),
    )
    in_largest_core = col("core") == col("largest_core")
    n_other_blocks = col("n_loose")
    node_hash = xxhash64("node")
    n_tiles = when(in_largest_core, n_other_blocks).otherwise(
        n_other_blocks + col("n_settled")
    )
    return (
        with_leader.join(
            broadcast_if_small(checkpoint(sizes.filter("n > 1 AND n_loose > 0")), 64),
            "leader",
        )
        .withColumn(
            "block",
            when(
                in_largest_core, n_other_blocks + pmod(node_hash, "n_settled")
            ).otherwise(pmod(node_hash, n_other_blocks)),
        )
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .selectExpr(
            "leader",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "node",
            "core",
            "n_copies",
            "text",
            "slice(leaders, 1, n_earlier) AS earlier_leaders",
        )
    )


def _compare_tiles(
    tile_rows: DataFrame, shingler: Shingler, threshold: JaccardThreshold
) -> DataFrame:
    """For each tile, return every linked ``node``, its minimum connected node and its ``n_links`` to documents."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, shingler, threshold.percent)

    return tile_rows.groupBy("leader", "low", "high").applyInArrow(
        compare, "node long, lowest long, n_links long"
    )


def _compare_tile(tile: pa.Table, shingler: Shingler, min_percent: int) -> pa.Table:
    """Find links in a tile. Each pair counts once: in its core, or else in its tile under its first shared leader."""
    nodes, n_copies, blocks = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block")
    )
    cores = tile["core"].fill_null(-1).to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    similarity_masks = iter_similar_sets(
        [shingler(text) for text in tile["text"].to_pylist()], min_percent
    )
    leader_overlaps = iter_overlap_counts(
        [np.array(leaders, np.int64) for leaders in tile["earlier_leaders"].to_pylist()]
    )
    roots = nodes.copy()
    n_links = np.zeros_like(nodes)
    for i, (is_similar, n_shared_leaders) in enumerate(
        zip(similarity_masks, leader_overlaps)
    ):
        is_counted = (n_shared_leaders > 0) | (
            (cores[:i] == cores[i]) & (cores[i] >= 0)
        )
        matches = np.flatnonzero(
            is_similar & ~is_counted & (is_single_block | (blocks[:i] != blocks[i]))
        )
        if len(matches):
            n_links[matches] += n_copies[i]
            n_links[i] += n_copies[matches].sum()
            merged_roots = np.unique(roots[np.append(matches, i)])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": nodes, "lowest": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _build_duplicate_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``keeper`` and the per-document ``n_links`` for each set with duplicates or links."""
    roots = connected_components(links.select("node", "lowest"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    linked = checkpoint(
        sets.join(link_counts, "node", "left")
        .withColumn("n_links", col("n_copies") - 1 + coalesce("to_others", lit(0)))
        .filter("n_links > 0")
        .join(roots, "node", "left")
        .select("digest", "key", "n_links", coalesce("root", "node").alias("root"))
    )
    canonical_keys = checkpoint(
        linked.groupBy("root").agg(_min_key("key").alias("keeper"))
    )
    return linked.join(broadcast_if_small(canonical_keys, 64), "root").select(
        "digest", "keeper", "n_links"
    )
