"""Graph algorithms over edge tables with the bigint columns ``source`` and ``target``.

Each hop is a join followed by a grouped minimum, so a high-degree vertex is spread across many
tasks. Hops repeat until convergence, and the result is materialized every few hops to truncate
lineage and limit recomputation after an executor failure.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.dedup import first_per_key
from cuadre.operators.joins import skew_join, union_by_name
from cuadre.sources.scratch import materialize, materialize_measured, release

# Number of hops between materializations. These hops reuse a single shuffle of the edges.
_HOPS_PER_STEP = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``component`` for every vertex with an edge, ignoring direction.

    Component ids are arbitrary and only meaningful when compared for equality.
    """
    labels = _propagate_min_label(
        _to_bidirectional_edges(edges).withColumn("way", F.lit(0)), undirected=True
    )
    return labels.select("vertex", F.col("label").alias("component"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``component`` for strongly connected components of 2 or more vertices.

    Mutually reachable vertices share a component, whose id is one of its vertices. Each iteration
    finds the minimum upstream and downstream label of every vertex. Where the two are equal, the
    component is complete. An edge whose endpoints differ on either label cannot be on a cycle and
    is dropped, which splits the remaining graph into progressively smaller subgraphs.
    """
    edges = materialize(_trim_dangling_edges(edges.where("source <> target")), "edges")
    components = []
    while True:
        labels = _propagate_min_label(
            _to_bidirectional_edges(_trim_dangling_edges(edges)), undirected=False
        )
        vertex_labels = labels.groupBy("vertex").agg(
            F.min(F.when(F.col("way") == 0, F.col("label"))).alias("upstream"),
            F.min(F.when(F.col("way") == 1, F.col("label"))).alias("downstream"),
        )
        inner_edges = skew_join(
            skew_join(
                edges,
                vertex_labels.withColumnRenamed("vertex", "source"),
                "source",
                "inner",
            ),
            vertex_labels.withColumnRenamed("vertex", "target"),
            ["target", "upstream", "downstream"],
            "left_semi",
        )
        is_complete = F.col("upstream") == F.col("downstream")
        inner_edges, unresolved_count = materialize_measured(
            inner_edges, "inner-edges", F.count_if(~is_complete)
        )
        release(labels, edges)
        components.append(inner_edges.where(is_complete).select("source", "upstream"))
        if not unresolved_count:
            return union_by_name(components).toDF("vertex", "component").distinct()
        edges = inner_edges.where(~is_complete).select("source", "target")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source BFS and return ``vertex``, ``hops`` and ``origin`` per reachable vertex.

    ``origins`` has the columns ``vertex`` and ``origin``, a label propagated along the edges.
    Each vertex gets the label of its nearest origin, with ties broken by the smallest label.
    """
    distinct_edges = materialize(edges.select("source", "target").distinct(), "links")
    visited = origins.groupBy("vertex").agg(
        F.lit(0).alias("hops"), F.min("origin").alias("origin")
    )
    for depth in count(0, _HOPS_PER_STEP):
        frontiers = [visited.where(F.col("hops") == depth)]
        for _ in range(_HOPS_PER_STEP):
            sources = frontiers[-1].withColumnRenamed("vertex", "source")
            messages = skew_join(distinct_edges, sources, "source", "inner").groupBy(
                "target"
            )
            frontiers.append(
                messages.agg(F.min("hops") + 1, F.min("origin")).toDF(*visited.columns)
            )
        nearest = first_per_key(
            union_by_name([visited, *frontiers[1:]]), ["vertex"], "hops", "origin"
        )
        previous_visited = visited
        visited, max_hops = materialize_measured(nearest, "reached", F.max("hops"))
        release(previous_visited)
        if max_hops != depth + _HOPS_PER_STEP:
            release(distinct_edges)
            return visited


def _is_self_loop() -> Column:
    """Match self-loops, which carry a vertex's own label through the propagation join."""
    return F.col("source") == F.col("target")


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge forward (``way`` 0) and reversed (``way`` 1), with self-loops on both ends."""
    directed_edges = edges.selectExpr(
        "stack(2, 0, source, target, 1, target, source) AS (way, a, b)"
    )
    return directed_edges.selectExpr(
        "way", "stack(3, a, b, a, a, b, b) AS (source, target)"
    )


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose target has no outgoing edge."""
    with_incoming = edges.select(F.col("target").alias("source")).distinct()
    with_outgoing = edges.select(F.col("source").alias("target")).distinct()
    return skew_join(
        skew_join(edges, with_incoming, "source", "left_semi"),
        with_outgoing,
        "target",
        "left_semi",
    )


def _propagate_min_label(links: DataFrame, *, undirected: bool) -> DataFrame:
    """For each ``way`` and ``vertex``, set ``label`` to the minimum vertex that can reach it.

    Vertices are compared by hash so that id ordering cannot slow convergence. Besides receiving
    labels from its neighbours, each vertex adopts the label of its label vertex (pointer jumping).
    In undirected graphs it also sends an improved label back to its previous label vertex. With
    these shortcuts, a chain of length n converges in about log(n) iterations.
    """
    links = materialize(links.distinct(), "links")
    label_changed = F.col("label") != F.col("former")
    labels = links.where(_is_self_loop()).selectExpr(
        "way", "source AS vertex", "source AS label", "source AS former"
    )
    back_messages, to_release = [], []
    while True:
        labels = _propagate_one_hop(links, labels, back_messages)
        for _ in range(_HOPS_PER_STEP - 1):
            labels = _propagate_one_hop(links, labels, [])
        stored_labels, changed_count = materialize_measured(
            labels, "labels", F.count_if(label_changed)
        )
        release(*to_release)
        to_release = [stored_labels]
        if not changed_count:
            release(links)
            return stored_labels
        if undirected:
            back_messages = [
                stored_labels.where(label_changed).selectExpr(
                    "way", "former AS vertex", "label"
                )
            ]
        labels = _shortcut_labels(stored_labels)


def _propagate_one_hop(
    links: DataFrame, labels: DataFrame, extra_messages: list[DataFrame]
) -> DataFrame:
    """Assign each vertex the minimum label it receives, preserving ``former`` via its self-loop."""
    source_labels = labels.withColumnRenamed("vertex", "source")
    messages = skew_join(links, source_labels, ["source", "way"], "inner").withColumns(
        {"vertex": F.col("target"), "former": F.when(_is_self_loop(), F.col("former"))}
    )
    min_label = F.min_by("label", F.xxhash64("label"))
    return (
        union_by_name([messages, *extra_messages])
        .groupBy("way", "vertex")
        .agg(min_label.alias("label"), F.min("former").alias("former"))
    )


def _shortcut_labels(labels: DataFrame) -> DataFrame:
    """Replace each label with that vertex's label (pointer jumping); ``former`` keeps the old."""
    pointers = labels.selectExpr("way", "vertex", "label AS former")
    parent_labels = labels.selectExpr("way", "vertex AS former", "label")
    return skew_join(pointers, parent_labels, ["former", "way"], "inner")
