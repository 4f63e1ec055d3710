"""Exact set similarity self-join in the metric space of Jaccard distance.

Pivots partition the sets into Voronoi regions: a set's *home* region is that of its nearest pivot.
If the triangle inequality cannot rule out a match with another region's members, the set is in
that region's window and is replicated there. Replication between two regions goes in one direction
only, so each matching pair is compared exactly once, in the home region of at least one of the
two. A region that is too large for one task is split recursively with its own pivots, until every
partition is a leaf in which all pairwise distances are computed.

Nearly all shingle sets are at distance 1 from one another, where pivots cannot separate them. The
first level therefore uses many pivots, and sets find them by prefix filtering on the rare shingles
that matching sets must share. This avoids computing distances to irrelevant pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.batches import lengths_to_segment_ids
from cuadre.llm.corpus import store, materialize_with_metric
from cuadre.operators.dedup import first_per_key, top_n_per_key
from cuadre.operators.joins import skew_join, union_by_name
from cuadre.sources.scratch import release

_MEMBER_COLUMNS = ["region", "set_id", "copies", "home", "shingles"]
_PIVOTS_PER_SPLIT = 8
_MAX_PARTITION_FRACTION = 0.8
_MAX_SETS_PER_SLICE = 512
_SHINGLE_BLOCK_SIZE = 4096

# Windows are widened and cores narrowed by this tolerance, so rounding errors cannot change a link.
_EPSILON = 1e-9


def metric_join(sets: DataFrame, percent: int, leaf_shingles: int) -> DataFrame:
    """Link the sets whose Jaccard similarity is at least ``percent`` percent.

    ``sets`` has a unique ``set_id``, distinct non-empty ``shingles``, and the number of ``copies``
    each set represents. Individual pairs are not returned. Each result row connects ``set_id`` to
    ``root`` and counts its ``links`` to copies of other sets; sum a set's rows to get its total.
    """
    radius = 1 - percent / 100
    weight = F.greatest(F.size("shingles"), F.lit(leaf_shingles // _MAX_SETS_PER_SLICE))
    members = _first_regions(sets, percent)
    leaves, links, intermediates = [], [], [members]
    while True:
        weights = members.groupBy("region").agg(F.sum(weight).alias("weight"))
        is_oversized = F.col("weight") > leaf_shingles
        weights, num_oversized = materialize_with_metric(
            weights, "region-weights", F.count_if(is_oversized)
        )
        small_regions = skew_join(
            members, weights.where(is_oversized), "region", "left_anti"
        )
        leaves.append(
            small_regions.withColumns(dict.fromkeys(["slice", "low", "high"], F.lit(0)))
        )
        intermediates.append(weights)
        if not num_oversized:
            break
        large_regions = skew_join(
            members, weights.where(is_oversized), "region", "inner"
        )
        split_regions = store(_split(large_regions, radius), "split-regions")
        partitions = split_regions.select("*", F.explode("cells").alias("part"))
        fractions = partitions.groupBy("region", "part").agg(
            (F.sum(weight) / F.min("weight")).alias("share")
        )
        dense_regions = (
            fractions.where(F.col("share") > _MAX_PARTITION_FRACTION)
            .select("region")
            .distinct()
        )
        dense_regions = store(dense_regions, "tight-regions")
        clusters = skew_join(split_regions, dense_regions, "region", "left_semi")
        leaves.append(_tile_regions(clusters, weight, leaf_shingles))
        links.append(_get_core_links(clusters))
        members = skew_join(
            partitions, dense_regions, "region", "left_anti"
        ).withColumns(
            {
                "region": F.concat_ws("/", "region", "part"),
                "home": F.col("home") & (F.col("part") == F.col("cell")),
            }
        )
        members = store(members.select(_MEMBER_COLUMNS), "regions")
        intermediates += [split_regions, dense_regions, members]

    def join_leaf(leaf: pa.Table) -> pa.Table:
        return _join_leaf(leaf, percent)

    grouped = union_by_name(leaves).groupBy("region", "low", "high")
    links.append(grouped.applyInArrow(join_leaf, "set_id long, root long, links long"))
    result = store(union_by_name(links), "links")
    release(*intermediates)
    return result


def _first_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to top-level regions, dropping those with no shared prefix shingle."""
    prefixes = _get_prefix_shingles(sets, percent)
    pivots = _find_candidate_pivots(prefixes)
    assignments = store(
        first_per_key(
            _with_pivot_distance(pivots, sets), ["set_id"], "distance", "pivot"
        ),
        "homes",
    )

    # By the triangle inequality, the pivot distances of two matching sets differ by at most the
    # radius. Sets are replicated from the smaller region to the larger, so big clusters stay put.
    margin = 1 - percent / 100 + _EPSILON
    windows = assignments.groupBy("pivot").agg(
        F.struct(F.count("*"), "pivot").alias("host"),
        (F.min("distance") - margin).alias("nearest"),
        (F.max("distance") + margin).alias("farthest"),
    )
    home_regions = skew_join(assignments, windows, "pivot", "inner").selectExpr(
        "set_id", "host AS own"
    )
    assigned_prefixes = store(
        skew_join(prefixes, home_regions, "set_id", "inner"), "placed-shingles"
    )
    shingle_regions = assigned_prefixes.selectExpr("shingle", "own AS host").distinct()
    candidates = skew_join(
        assigned_prefixes, shingle_regions, "shingle", "inner"
    ).where("own < host")
    candidates = _with_pivot_distance(
        candidates.select("set_id", "host.pivot").distinct(), sets
    )
    replicas = skew_join(candidates, windows, "pivot", "inner")
    replicas = replicas.where("distance BETWEEN nearest AND farthest")

    members = union_by_name(
        [assignments.withColumn("home", F.lit(True)), replicas]
    ).fillna({"home": False})
    members = members.withColumn("region", F.col("pivot").cast("string")).select(
        _MEMBER_COLUMNS
    )
    members = store(members, "regions")
    release(prefixes, pivots, assignments, assigned_prefixes)
    return members


def _get_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared shingles after prefix filtering.

    The most frequent shingles are dropped, as many as cannot reach the threshold on their own.
    Two matching sets therefore both keep the rarest shingle they have in common.
    """
    exploded = sets.selectExpr(
        "set_id",
        "CAST(size(shingles) AS BIGINT) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = exploded.groupBy("shingle").count().where("count > 1")
    rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("count"), "shingle")
    )
    ranked = skew_join(exploded, shared_shingles, "shingle", "inner").withColumn(
        "place", rank.cast("long")
    )
    prefixes = ranked.where(100 * F.col("place") >= percent * F.col("size"))
    return store(prefixes.select("set_id", "shingle"), "rare-shingles")


def _find_candidate_pivots(prefixes: DataFrame) -> DataFrame:
    """Pair each ``set_id`` with every selected ``pivot`` reachable through its prefix shingles.

    Pivots are selected by min-hash label propagation: each shingle takes the label with the lowest
    hash among its sets, then each set does the same among its shingles. After two rounds, a
    cluster of similar sets has few pivots regardless of its size.
    """
    labels = prefixes.withColumn("pivot", F.col("set_id"))
    candidates_by_round = []
    for _ in range(2):
        shingle_pivots = labels.groupBy("shingle").agg(_pick_by_min_hash("pivot"))
        candidates = skew_join(prefixes, shingle_pivots, "shingle", "inner").select(
            "set_id", "pivot"
        )
        candidates_by_round.append(store(candidates.distinct(), "nominees"))
        set_pivots = (
            candidates_by_round[-1].groupBy("set_id").agg(_pick_by_min_hash("pivot"))
        )
        labels = skew_join(prefixes, set_pivots, "set_id", "inner")
    selected = skew_join(
        candidates_by_round[-1],
        set_pivots.select("pivot").distinct(),
        "pivot",
        "left_semi",
    )
    selected = store(selected, "pivots")
    release(*candidates_by_round)
    return selected


def _pick_by_min_hash(name: str) -> Column:
    return F.min_by(name, F.xxhash64(name)).alias(name)


def _jaccard_distance(left: Column, right: Column) -> Column:
    """Return 1 - Jaccard similarity, rearranged so the intersection is computed only once."""
    return 2 - 1 / (
        1 - F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
    )


def _with_pivot_distance(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the set's columns and the Jaccard ``distance`` to each (``set_id``, ``pivot``) pair."""
    pivots = sets.select(
        F.col("set_id").alias("pivot"), F.col("shingles").alias("theirs")
    )
    joined = skew_join(
        skew_join(pairs, sets, "set_id", "inner"), pivots, "pivot", "inner"
    )
    return joined.withColumn(
        "distance", _jaccard_distance(F.col("shingles"), F.col("theirs"))
    ).drop("theirs")


def _split(members: DataFrame, radius: float) -> DataFrame:
    """Sample new pivots and add each member's Voronoi ``cell`` and all ``cells`` it must be in.

    A set within ``radius`` of a home member of another cell is at most twice the radius farther
    from that cell's pivot than from its own. ``core`` flags home members within half the radius
    of the region's centre, the shingles found in a majority of pivots. All core members are
    therefore within the radius of one another.
    """
    sample_hash = F.xxhash64("region", "set_id")
    sampled = top_n_per_key(
        members.where("home"), ["region"], [sample_hash], _PIVOTS_PER_SPLIT, "place"
    )
    pivots = sampled.groupBy("region").agg(
        F.sort_array(F.collect_list("shingles")).alias("pivots")
    )
    votes = pivots.withColumn("votes", F.sort_array(F.flatten("pivots")))
    majority = F.expr(
        "filter(votes, (own, at) -> own = get(votes, at + size(pivots) div 2))"
    )
    pivots = votes.select(
        "region", "pivots", F.array_distinct(majority).alias("centre")
    )

    shingles = F.col("shingles")
    distances = F.col("distances")
    with_distances = skew_join(members, pivots, "region", "inner").withColumns(
        {
            "distances": F.transform(
                "pivots", lambda pivot: _jaccard_distance(shingles, pivot)
            ),
            "core": F.col("home")
            & (_jaccard_distance(shingles, F.col("centre")) <= radius / 2 - _EPSILON),
        }
    )
    with_distances = with_distances.withColumn(
        "cell", F.array_position(distances, F.array_min(distances)) - 1
    )

    def is_required(cell: Column) -> Column:
        in_window = distances[cell] - F.array_min(distances) <= 2 * radius + _EPSILON
        return in_window & (~F.col("home") | (cell <= F.col("cell")))

    cells = F.filter(F.sequence(F.lit(0), F.size(distances) - 1), is_required)
    return with_distances.select(
        *_MEMBER_COLUMNS, "weight", "core", "cell", cells.alias("cells")
    )


def _get_core_links(clusters: DataFrame) -> DataFrame:
    """Return the links within each core, whose members all match without being compared."""
    core = clusters.where("core")
    totals = core.groupBy("region").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    linked = skew_join(core, totals, "region", "inner")
    return linked.selectExpr("set_id", "root", "total - copies AS links")


def _tile_regions(clusters: DataFrame, weight: Column, leaf_shingles: int) -> DataFrame:
    """Hash-partition regions too dense for pivots into slices, and pair the slices into leaves.

    Slices are numbered with the core first, then the other home members, then the replicas.
    Core-to-core and replica-to-replica slice pairs need no comparison and are skipped.
    """
    role_predicates = {
        "cores": "core",
        "rims": "home AND NOT core",
        "visitors": "NOT home",
    }
    slice_counts = clusters.groupBy("region").agg(
        *(
            F.ceil(
                F.sum(F.when(F.expr(predicate), weight).otherwise(0)) / leaf_shingles
            ).alias(name)
            for name, predicate in role_predicates.items()
        )
    )
    sliced = skew_join(clusters, slice_counts, "region", "inner").selectExpr(
        *_MEMBER_COLUMNS,
        """CASE WHEN core THEN pmod(xxhash64(set_id), cores)
            WHEN home THEN cores + pmod(xxhash64(set_id), rims)
            ELSE cores + rims + pmod(xxhash64(set_id), visitors) END AS slice""",
        "IF(core, cores, 0) AS lowest",
        "cores + rims + IF(home, visitors, 0) - 1 AS highest",
    )
    paired_slices = F.expr(
        "explode(IF(lowest <= highest, sequence(lowest, highest), array()))"
    )
    return sliced.withColumn("partner", paired_slices).selectExpr(
        *_MEMBER_COLUMNS,
        "slice",
        "least(slice, partner) AS low",
        "greatest(slice, partner) AS high",
    )


def _join_leaf(leaf: pa.Table, percent: int) -> pa.Table:
    """Compare members pairwise, either within a small region or between two slices."""
    ids, copies, is_home, slices = (
        leaf[n].to_numpy() for n in ("set_id", "copies", "home", "slice")
    )
    sizes = pc.list_value_length(leaf["shingles"]).to_numpy().astype(np.int64)
    overlap = np.zeros((len(ids), len(ids)), np.int64)
    for block in _iter_incidence_blocks(
        pc.list_flatten(leaf["shingles"]).to_numpy(), sizes
    ):
        overlap += (block @ block.T).astype(np.int64)
    adjacency = (100 * overlap >= percent * (sizes[:, None] + sizes - overlap)) & (
        is_home[:, None] | is_home
    )
    if leaf["low"][0] != leaf["high"][0]:
        adjacency &= slices[:, None] != slices
    np.fill_diagonal(adjacency, False)

    previous_roots, roots = None, np.arange(len(ids))
    while not np.array_equal(previous_roots, roots):
        previous_roots = roots
        roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = roots[roots]
    result = pa.table({"set_id": ids, "root": ids[roots], "links": adjacency @ copies})
    return result.filter(adjacency.any(axis=1))


def _iter_incidence_blocks(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column blocks of the binary set-by-shingle incidence matrix, for shared shingles."""
    order = np.argsort(shingles)
    equals_previous = np.diff(shingles[order], prepend=~shingles[order[0]]) == 0
    is_shared = equals_previous | np.roll(equals_previous, -1)
    rows = lengths_to_segment_ids(sizes)[order][is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    for offset in range(0, columns.max(initial=-1) + 1, _SHINGLE_BLOCK_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _SHINGLE_BLOCK_SIZE])
        block = np.zeros((len(sizes), columns[end - 1] - offset + 1), np.float32)
        block[rows[start:end], columns[start:end] - offset] = 1
        yield block
