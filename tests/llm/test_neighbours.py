import numpy as np
import pytest

from cuadre.llm.corpus import read_table
from cuadre.llm.kmeans_tree import KMeansTree
from cuadre.llm.neighbours import VectorIndex
from cuadre.llm.queries import nearest_neighbours
from tests.support.compare import collect_sorted_rows


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS leaf", "0 AS score", "0 AS rank"
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 12)) * rng.uniform(0.5, 2, (30, 1))
    return centres[rng.integers(30, size=count)] + rng.normal(0, 0.2, (count, 12))


def compute_recall(results, vectors, k):
    """Validate every score and rank, then return recall@k against exact search."""
    hits, query_ids = 0, range(0, len(vectors), 20)
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        query_rows = [row for row in results if row[0] == query_id]
        assert [rank for _, rank, _, _ in query_rows] == list(range(1, k + 1))
        assert [row[2] for row in query_rows] == [
            n for n in exact_ranking if n in {row[2] for row in query_rows}
        ]
        assert [row[3] for row in query_rows] == pytest.approx(
            scores[[row[2] for row in query_rows]], abs=1e-12
        )
        hits += len({row[2] for row in query_rows} & set(exact_ranking[:k]))
    return hits / len(results)


def test_traversal_visits_each_leaf_once_and_every_vector_maps_to_a_leaf():
    vectors = make_clustered_vectors(500)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(vectors[0])) == leaves
    assert set(tree.leaves_of(vectors)) <= set(leaves) and len(leaves) >= 50


def test_few_probes_reach_target_recall_with_one_third_duplicate_vectors(spark):
    vectors = make_clustered_vectors(1500)
    vectors[::3] = 2 * vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df, sample_size=600, branching=6, leaf_size=8)
    assert index.leaf_sizes.sum() == 1500
    results = collect_sorted_rows(
        index.search(embeddings_df.where("vec_id % 20 = 0"), k=10, shard_size=100)
    )
    assert compute_recall(results, vectors, 10) >= 0.95

    queries = index.vectors.where("id % 20 = 0").toArrow()
    (low_probes, _), (high_probes, recall) = (
        index.calibrate(queries, 10, target_recall) for target_recall in (0.5, 0.97)
    )
    assert low_probes < high_probes < index.tree.leaf_count / 2 and recall >= 0.97


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
        (1, [4.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = embeddings(spark, rows)
    result_df = VectorIndex.build(embeddings_df, leaf_size=1).search(
        embeddings_df.where("vec_id NOT IN (1, 2, 3)")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert VectorIndex.build(embeddings_df).search(embeddings_df).collect() == []


def test_query_reaches_target_recall(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        compute_recall(
            collect_sorted_rows(nearest_neighbours(spark, data_dir)), vectors, 20
        )
        >= 0.93
    )
