import random
import re

import pytest

from cuadre.llm import regions
from cuadre.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from cuadre.llm.queries import near_duplicate_classes
from tests.llm.support import documents, make_edge_case_rows, prose, run_reference_sql
from tests.support.compare import assert_same_rows, collect_sorted_rows


def reference_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_neighbours(shingle_sets, threshold_percent):
    return [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]


def find_reachable(adjacency, start):
    seen, frontier = {start}, {start}
    while (
        frontier := {neighbour for node in frontier for neighbour in adjacency[node]}
        - seen
    ):
        seen |= frontier
    return seen


def edited(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_clusters_and_link_counts_match_brute_force(spark):
    rng = random.Random(1)
    chain = [prose("chain", 120)]
    for _ in range(25):
        chain.append(edited(chain[-1], rng, 1))
    texts = [
        *chain,
        *(
            edited(prose(group, 150), rng, rng.randrange(5))
            for group in [1] * 40 + [2] * 9
        ),
        *(
            prose("shared passage") + " " + prose(n, rng.randrange(40))
            for n in range(30)
        ),
        *(prose(f"loner {n}") for n in range(20)),
        *("One two", "one\tTWO", "one two three", "É b", "é b", "a a a a a", "a a a a"),
        # 17 of 20 shingles is exactly the 85% threshold; 16 of 20 falls below it.
        *(" ".join(prose("tie", 23).split()[:length]) for length in (23, 20)),
        *(" ".join(prose("miss", 23).split()[:length]) for length in (23, 19)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, chain[0])]
    shingle_sets = [reference_shingles(text, 4) for _, text in rows]
    neighbours = reference_neighbours(shingle_sets, 85)
    expected = [
        (
            doc_id,
            len(shingle_sets[n]),
            min(
                {rows[member][0] for member in find_reachable(neighbours, n)} - {None},
                default=None,
            ),
            len(neighbours[n]),
        )
        for n, (doc_id, _) in enumerate(rows)
    ]
    clusters_df = cluster_by_jaccard(documents(spark, rows), 4, 85, leaf_shingles=2000)
    assert_same_rows(
        collect_sorted_rows(
            clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
        ),
        expected,
    )


def test_large_region_is_split_recursively_and_each_pair_is_counted_once(
    spark, monkeypatch
):
    rng = random.Random(2)
    shingle_sets = {frozenset(range(start, start + 40)) for start in range(0, 300, 2)}
    shingle_sets |= {
        frozenset({*range(1000, 1060), *rng.sample(range(2000, 2030), 3)})
        for _ in range(60)
    }
    shingle_sets = sorted(map(sorted, shingle_sets))
    sets_df = spark.createDataFrame(
        [(n, 2, shingles) for n, shingles in enumerate(shingle_sets)],
        "set_id long, copies long, shingles array<long>",
    )
    single_region_df = sets_df.selectExpr(
        "'all' AS region", "set_id", "copies", "true AS home", "shingles"
    )
    monkeypatch.setattr(regions, "_first_regions", lambda *_: single_region_df)
    split_calls, original_split = [], regions._split
    monkeypatch.setattr(
        regions, "_split", lambda *args: split_calls.append(1) or original_split(*args)
    )

    link_counts = [0] * len(shingle_sets)
    adjacency = [set() for _ in shingle_sets]
    for set_id, root, count in regions.metric_join(
        sets_df, 85, leaf_shingles=1800
    ).collect():
        link_counts[set_id] += count
        adjacency[set_id].add(root)
        adjacency[root].add(set_id)
    expected_adjacency = reference_neighbours(list(map(set, shingle_sets)), 85)
    assert len(split_calls) > 1
    assert link_counts == [2 * len(neighbours) for neighbours in expected_adjacency]
    assert all(
        find_reachable(adjacency, n) == find_reachable(expected_adjacency, n)
        for n in range(len(shingle_sets))
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose("original", 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (5, text.upper()),
        (4, prose("other")),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [rows[1], rows[3], *set(make_edge_case_rows())],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard(documents(spark, []), percent=0)


def test_query_matches_reference_sql(spark, sample_books):
    actual = near_duplicate_classes(spark, sample_books).collect()
    assert_same_rows(actual, run_reference_sql("near_duplicate_classes", sample_books))
