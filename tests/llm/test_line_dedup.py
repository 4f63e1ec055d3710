import random
from itertools import pairwise
from os.path import commonprefix

from cuadre.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from cuadre.llm.suffix_array import SuffixArray
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_sorted_rows


def reference_line_dedup(rows, min_chars):
    seen_suffixes = []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            suffix = lines[start:]
            run = max(
                (commonprefix([seen, suffix]) for seen in seen_suffixes),
                key=len,
                default=[],
            )
            if sum(len(line) + 1 for line in run) >= min_chars and "".join(run).strip():
                removed_indices.update(range(start, start + len(run)))
            seen_suffixes.append(suffix)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(5)
    sequences = [
        [1] * 11,
        [1, 2] * 5,
        [1, 2] * 5,
        *(rng.choices([1, 2, 3], k=9) for _ in "abcd"),
    ]
    symbols = [
        (n, offset, symbol, 0)
        for n, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    symbols_df = spark.createDataFrame(symbols, "n int, at int, head long, tail long")
    suffix_array = SuffixArray.of(symbols_df, ["n"], "at")
    ranked = sorted(
        {
            (s.rank, tuple(sequences[s.n][s.at :]))
            for s in suffix_array.suffixes.collect()
        }
    )
    assert [suffix for _, suffix in ranked] == sorted(
        {tuple(sequences[n][offset:]) for n, offset, *_ in symbols}
    )

    pairs = [
        (a, b, len(commonprefix([suffix_a, suffix_b])))
        for (a, suffix_a), (b, suffix_b) in pairwise(ranked)
    ]
    pairs_df = spark.createDataFrame(pairs, "a long, b long, expected int")
    assert (
        collect_sorted_rows(
            suffix_array.with_common_prefix(pairs_df, "a", "b"), "a", "b", "lcp"
        )
        == pairs
    )


def test_deduplicated_texts_match_brute_force(spark):
    rng = random.Random(6)
    lines = ["", "a", "bb", "cccc", "d" * 9, "e" * 14]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 14))) for _ in range(70)]
    texts += [
        f"{text}\nonly in {n}\n{texts[n + 1]}" for n, text in enumerate(texts[:10])
    ]
    texts += [texts[0]] * 40 + ["\n".join(["z"] * 15)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = remove_repeated_lines(documents(spark, rows), min_chars=12)
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        reference_line_dedup(rows, 12)
    )


def test_short_line_shared_by_many_documents_is_kept_once(spark):
    rows = [(n, f"{prose(n, 5)}\nOk.\nown {n}\n\nend {n}") for n in range(30)]
    assert collect_sorted_rows(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == [rows[0], *((n, text.replace("\nOk.", "")) for n, text in rows[1:])]


def test_removes_duplicate_runs_of_any_length_unless_all_blank(spark):
    rng = random.Random(7)
    lines = ["", "", "", " ", *"abcdef"]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=1 + n % 12)))
        for n in range(80)
    ]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        reference_line_dedup(rows, 1)
    )


def test_each_version_of_append_only_text_keeps_only_its_new_line(spark):
    lines = [prose("heading"), *(f"entry {n}" for n in range(1, 40))]
    rows = [(n, "\n".join(lines[: n + 1])) for n in range(40)]
    result_df = remove_repeated_lines(documents(spark, [*rows, (40, rows[5][1])]))
    assert_same_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.removed_runs)))
            for row in result_df.collect()
        ],
        [
            (0, lines[0], []),
            *((n, lines[n], [(0, n, n - 1, 0)]) for n in range(1, 40)),
            (40, "", [(0, 6, 5, 0)]),
        ],
    )


def test_removed_runs_reference_first_occurrence_and_edge_cases_are_unchanged(spark):
    passage = f"{prose('passage')}\nshort"
    rows = [
        (2, f"own\n{passage}\nend"),
        (1, f"a\nb\n{passage}"),
        (3, "short\nend"),
        (None, passage),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.removed_runs)))
            for row in result_df.collect()
        ],
        [
            (2, "own\nend", [(1, 2, 1, 2)]),
            (None, "", [(0, 2, 1, 2)]),
            (3, "", [(0, 2, 2, 2)]),
            *((*row, []) for row in [rows[1], *make_edge_case_rows()]),
        ],
    )


def test_identical_runs_reference_first_occurrence_inside_longer_run(spark):
    a, b, c, d = map(prose, "abcd")
    texts = [[a, b, c], [b], [a, b, c], ["own", b], [b, d], [b, d, "between", b, d]]
    rows = [(n, "\n".join(lines)) for n, lines in enumerate(texts)]
    result_df = remove_repeated_lines(documents(spark, [*rows, (None, b)]))
    assert {
        row.doc_id: list(map(tuple, row.removed_runs)) for row in result_df.collect()
    } == {
        0: [],
        1: [(0, 1, 0, 1)],
        2: [(0, 3, 0, 0)],
        3: [(1, 1, 0, 1)],
        4: [(0, 1, 0, 1)],
        5: [(0, 2, 4, 0), (3, 2, 4, 0)],
        None: [(0, 1, 0, 1)],
    }


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [(1, prose(1)), (2, prose(1)), (3, ""), (4, None), (5, prose(1) + "\nrest")]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "removed_runs") == [
        (1, prose(1), "mine"),
        (3, "", "mine"),
        (4, None, "mine"),
        (5, "rest", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
