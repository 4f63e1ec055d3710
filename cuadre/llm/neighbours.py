"""Approximate maximum inner product search using a hierarchical k-means tree.

Every vector is assigned to a leaf. Adjacent leaves are packed into shards of bounded size, and an
oversized leaf, such as one with many identical vectors, spans several shards. Each query traverses
the tree in best-bin-first order and is routed to the shards of the leaves it visits. The number of
visits is increased until it reaches the target recall on a sample with known exact neighbours.

A row is ignored if its id is null, or if its vector is null, is all zeros, has a null or
non-finite component, or does not have the most common length. Rows are deduplicated by id, keeping
the vector that sorts first. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cuadre.llm.batches import lengths_to_offsets, concat_ranges, run_starts
from cuadre.llm.corpus import store
from cuadre.llm.kmeans_tree import KMeansTree
from cuadre.operators.dedup import first_per_key, top_n_per_key
from cuadre.operators.joins import skew_join
from cuadre.sources.scratch import release

_PAIR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)
_PROBES_PER_TASK = 2048
_MAX_SCORES_PER_BLOCK = 1 << 20
_WIDENING_FACTOR = 1.15

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree with its indexed vectors (``id``, ``vector``, ``leaf``) and leaf sizes."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_size: int = 32_768,
        branching: int = 16,
        leaf_size: int = 64,
    ) -> VectorIndex:
        """Index every ``vec_id`` and ``embedding`` in a tree fitted to ``sample_size`` of them."""
        valid_vectors = store(_get_valid_vectors(df), "vectors")
        length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        dimensions, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = valid_vectors.where(F.size("vector") == dimensions)
        sample = (
            _to_matrix(_sample_vectors(vectors, count, sample_size))
            if count
            else np.zeros((1, 1))
        )
        tree = KMeansTree.fit(sample, branching, leaf_size)

        def assign_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.leaves_of(_to_matrix(batch)))
                )

        indexed = vectors.mapInArrow(
            assign_leaves, "id long, vector array<double>, leaf int"
        )
        indexed = store(indexed, "indexed-vectors")
        release(valid_vectors)
        leaf_sizes = np.zeros(len(tree.children), np.int64)
        for leaf, size in indexed.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(tree, indexed, leaf_sizes)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        calibration_size: int = 256,
        shard_size: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query never matches the row with its own id, and returns all other rows if there are at
        most ``k``. Ties are broken by the smaller ``vec_id``. ``recall`` is calibrated on up to
        ``calibration_size`` queries against all indexed rows. The result is empty if there are no
        queries or no indexed rows.
        """
        valid_queries = _get_valid_vectors(queries).where(
            F.size("vector") == self.tree.centres.shape[1]
        )
        valid_queries = store(valid_queries, "queries")
        num_visits = self.calibrate(
            _sample_vectors(valid_queries, valid_queries.count(), calibration_size),
            k,
            recall,
        )[0]

        def search_shard(probes: pa.Table, members: pa.Table) -> pa.Table:
            return _search_shard(probes, members, k)

        # Repartition explicitly: tree traversal costs far more than the input size suggests.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = valid_queries.repartition(num_partitions, "id")
        probes = store(self._probes(repartitioned, num_visits, k, shard_size), "probes")
        release(valid_queries)
        # Salt each shard's probes into groups and replicate the shard once per group.
        num_groups = F.ceil(F.count("*") / _PROBES_PER_TASK).alias("groups")
        groups_per_shard = probes.groupBy("shard").agg(num_groups)

        def group_by_salted_shard(df: DataFrame, salt_sql: str) -> GroupedData:
            salted = skew_join(df, groups_per_shard, "shard", "inner").withColumn(
                "group", F.expr(salt_sql)
            )
            return salted.drop("groups").groupBy("shard", "group")

        cogrouped = group_by_salted_shard(probes, "pmod(xxhash64(id), groups)").cogroup(
            group_by_salted_shard(
                self._members(shard_size), "explode(sequence(0, groups - 1))"
            )
        )
        candidates = cogrouped.applyInArrow(
            search_shard, from_arrow_schema(_PAIR_SCHEMA)
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(self, queries: pa.Table, k: int, recall: float) -> tuple[int, float]:
        """Return the visit count that clears ``recall`` by two standard errors, and its recall."""
        true_leaves = (
            self._leaves_of_true_neighbours(queries, k) if len(queries) else {}
        )
        if not true_leaves:
            return 1, 1.0
        required_visits = []
        for query_id, vector in zip(queries["id"].to_pylist(), _to_matrix(queries)):
            if query_id in true_leaves:
                leaf_ranks = {
                    leaf: rank
                    for rank, leaf in enumerate(self.tree.best_bins(vector), 1)
                }
                required_visits.append(
                    np.array([leaf_ranks[leaf] for leaf in true_leaves[query_id]])
                )
        num_visits = 1
        while True:
            recalls = np.array(
                [(ranks <= num_visits).mean() for ranks in required_visits]
            )
            lower_bound = recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls))
            if lower_bound >= recall or num_visits >= self.tree.leaf_count:
                return num_visits, float(recalls.mean())
            num_visits = ceil(num_visits * _WIDENING_FACTOR)

    def _leaves_of_true_neighbours(
        self, queries: pa.Table, k: int
    ) -> dict[int, list[int]]:
        def brute_force_search(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                all_pairs = [(np.arange(len(queries)), np.arange(len(batch)))]
                yield from _score_top_k_pairs(
                    queries, pa.table(batch), all_pairs, k
                ).to_batches()

        nearest = _top_k_per_query(
            self.vectors.mapInArrow(
                brute_force_search, from_arrow_schema(_PAIR_SCHEMA)
            ),
            k,
        )
        return dict(nearest.groupBy("query_id").agg(F.collect_list("leaf")).collect())

    def _members(self, shard_size: int) -> DataFrame:
        """Add ``shard`` by hashing each vector into its leaf's offset range and bucketing that."""
        leaf_offset, leaf_size = (
            F.from_json(F.lit(str(values.tolist())), "array<long>")[F.col("leaf")]
            for values in (lengths_to_offsets(self.leaf_sizes), self.leaf_sizes)
        )
        position = leaf_offset + F.pmod(F.xxhash64("id"), leaf_size)
        return self.vectors.withColumn("shard", F.floor(position / shard_size))

    def _probes(
        self, queries: DataFrame, num_visits: int, k: int, shard_size: int
    ) -> DataFrame:
        """Return one row per query and target shard, with the ``leaves`` to search there."""
        tree = self.tree
        sizes = self.leaf_sizes
        offsets = lengths_to_offsets(self.leaf_sizes)
        first_shard = offsets[:-1] // shard_size
        shard_count = np.where(
            sizes > 0, (offsets[1:] - 1) // shard_size - first_shard + 1, 0
        )

        def select_leaves(query: np.ndarray) -> np.ndarray:
            bins = tree.best_bins(query)
            leaves = list(islice(bins, num_visits))
            while (
                sizes[leaves].sum() <= k and (next_leaf := next(bins, None)) is not None
            ):
                leaves.append(next_leaf)
            return np.sort(leaves).astype(np.int32)

        def route_to_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch)):
                    leaves = select_leaves(query)
                    shards = concat_ranges(first_shard[leaves], shard_count[leaves])
                    starts = run_starts(shards)
                    leaves_per_shard = pa.ListArray.from_arrays(
                        [*starts, len(shards)], leaves.repeat(shard_count[leaves])
                    )
                    replicas = batch.take(np.full(len(starts), row))
                    yield replicas.append_column(
                        "shard", pa.array(shards[starts])
                    ).append_column("leaves", leaves_per_shard)

        schema = "id long, vector array<double>, shard long, leaves array<int>"
        return queries.mapInArrow(route_to_shards, schema)


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("vector", lambda x: x != 0)
    valid_vectors = vectors.where(F.col("id").isNotNull() & is_finite & is_nonzero)
    return first_per_key(valid_vectors, ["id"], "vector")


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(pairs, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _sample_vectors(vectors: DataFrame, count: int, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` of the ``count`` vectors."""
    sample_hash = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 52))
    oversampled = vectors.where(
        sample_hash < 1.1 * max_rows / max(count, 1) * (1 << 52)
    )
    return oversampled.orderBy(sample_hash, "id").limit(max_rows).toArrow()


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _search_shard(probes: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return each probe's top ``k`` matches among the members of its selected leaves."""
    if not len(probes) or not len(members):
        return _PAIR_SCHEMA.empty_table()
    probe_indices = pc.list_parent_indices(probes["leaves"]).to_numpy()
    requests_by_leaf = _group_indices_by_value(
        pc.list_flatten(probes["leaves"]).to_numpy()
    )
    members_by_leaf = _group_indices_by_value(members["leaf"].to_numpy())
    blocks = [
        (probe_indices[requests_by_leaf[leaf]], indices)
        for leaf, indices in members_by_leaf.items()
        if leaf in requests_by_leaf
    ]
    return _score_top_k_pairs(probes, members, blocks, k)


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    starts = run_starts(values[order])
    return dict(zip(values[order][starts].tolist(), np.split(order, starts[1:])))


def _score_top_k_pairs(
    queries: pa.Table,
    members: pa.Table,
    blocks: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Score each block of (query indices, member indices) and return the top ``k`` per query.

    ``einsum`` sums every inner product in the same order, so identical vectors tie exactly.
    """
    query_ids = queries["id"].to_numpy()
    query_matrix = _to_matrix(queries)
    member_ids = members["id"].to_numpy()
    member_matrix = _to_matrix(members)
    top_scores = np.full((len(query_matrix), k), -np.inf)
    candidates, num_buffered = [(np.empty(0, int), np.empty(0, int), np.empty(0))], 0

    def prune_to_top_k() -> tuple[np.ndarray, ...]:
        rows, columns, scores = map(np.concatenate, zip(*candidates))
        order = np.flatnonzero(scores >= top_scores[rows, 0])
        order = order[
            np.lexsort([member_ids[columns[order]], -scores[order], rows[order]])
        ]
        order = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        return rows[order], columns[order], scores[order]

    for query_indices, member_indices in blocks:
        for rows in np.array_split(
            query_indices,
            ceil(len(query_indices) * len(member_indices) / _MAX_SCORES_PER_BLOCK),
        ):
            scores = np.einsum(
                "qd,nd->qn", query_matrix[rows], member_matrix[member_indices]
            )
            is_self_match = query_ids[rows, None] == member_ids[member_indices]
            scores[is_self_match] = -np.inf
            top_scores[rows] = np.partition(np.hstack([top_scores[rows], scores]), -k)[
                :, -k:
            ]
            row, column = np.nonzero((scores >= top_scores[rows, :1]) & ~is_self_match)
            candidates.append((rows[row], member_indices[column], scores[row, column]))
            num_buffered += len(row)
            if num_buffered > _MAX_SCORES_PER_BLOCK:
                candidates, num_buffered = [prune_to_top_k()], 0
    rows, columns, scores = prune_to_top_k()
    leaves = members["leaf"].take(columns)
    return pa.table(
        [query_ids[rows], member_ids[columns], scores, leaves], schema=_PAIR_SCHEMA
    )
