"""Test similarity joins against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from cuadre.operators.similarity import find_one_edit_pairs, find_similar_sets
from tests.support.compare import collect_sorted_rows


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_finds_each_pair_at_edit_distance_one_exactly_once(spark):
    rng = random.Random(1)
    long_text = "".join(rng.choices("abc", k=3000))
    texts = {"".join(rng.choices("abñ", k=rng.randrange(7))) for _ in range(300)}
    texts |= {
        long_text,
        long_text[1:],
        long_text[:-1] + "z",
        long_text[:1500] + "z" + long_text[1500:],
        "a" * 400,
        "a" * 401,
    }
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string")
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(0.5, 1), (0.3, 4), (0.8, 2), (1, 1)]
)
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, threshold, min_size):
    rng = random.Random(2)
    sets = [
        {int(rng.paretovariate(0.5)) for _ in range(rng.randrange(1, 25))}
        for _ in range(120)
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "owner long, item long"), threshold, min_size
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) / len(x | y) >= threshold
    ]
    assert expected and collect_sorted_rows(pairs_df) == expected
