from collections import Counter
from importlib.resources import files
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm.corpus import read_table
from cuadre.llm.license_templates import LICENSE_TEMPLATES
from cuadre.llm.licenses import TemplateIndex, scan_licenses
from cuadre.llm.queries import license_matches
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_sorted_rows


def dice(left, right):
    a = Counter(pairwise(left))
    b = Counter(pairwise(right))
    return 2 * (a & b).total() / (a.total() + b.total())


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", min_size=2, max_size=9),
    st.lists(st.text("abcd", max_size=16), max_size=3),
)
def test_size_bounds_cause_no_false_negatives(template, texts):
    index = TemplateIndex({"test": [" ".join(template)]}, 0.7)
    for text, matches in zip(
        texts, index.scan(pa.array(map(" ".join, texts), pa.string()))
    ):
        passages = (
            text[start:end] for start, end in combinations(range(len(text) + 1), 2)
        )
        assert bool(matches) == any(
            dice(passage, template) >= 0.7 for passage in passages
        )
        for match in matches:
            assert (
                match.dice
                == dice(text[match.first_word :][: match.n_words], template)
                >= 0.7
            )


def test_each_template_matches_only_its_own_license():
    named_templates = [
        (name, text)
        for name, variants in LICENSE_TEMPLATES.items()
        for text in variants
    ]
    texts = pa.array(
        [f"{prose(1, 5)} {text} {prose(2, 5)}" for _, text in named_templates]
    )
    matches_per_text = TemplateIndex(LICENSE_TEMPLATES, 0.8).scan(texts)
    assert [[match[:3] for match in matches] for matches in matches_per_text] == [
        [(name, 1, 5)] for name, _ in named_templates
    ]


def test_detects_reworded_embedded_and_multiple_licenses(spark):
    reworded = (
        LICENSE_TEMPLATES["MIT"][0]
        .replace("THE AUTHORS", "ACME")
        .replace("\n", "\n * ")
    )
    rows = [
        (1, reworded),
        (2, prose(1, 30_000) + " RELEASED under the “ＭＩＴ” licence!"),
        (3, "All rights reserved.\nLicensed under CC BY-NC 4.0."),
        (4, "The dog's license is under the table, with all the rights."),
    ]
    result_df = scan_licenses(documents(spark, rows + make_edge_case_rows()))
    assert_same_rows(
        collect_sorted_rows(
            result_df.selectExpr(
                "doc_id", "license", "round(dice, 1)", "matches.license"
            )
        ),
        [
            (1, "MIT", 1.0, ["MIT"]),
            (2, "MIT", 1.0, ["MIT"]),
            (
                3,
                "CC-BY-NC-4.0",
                1.0,
                ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
            ),
            *(
                (doc_id, None, None, [])
                for doc_id, _ in [rows[3], *make_edge_case_rows()]
            ),
        ],
    )


@pytest.mark.parametrize(
    "name",
    "Apache-2.0 MPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 CC0-1.0 CC-BY-SA-4.0".split(),
)
def test_detects_long_license_body_without_notice(name):
    text = (files("cuadre.llm") / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )
    body = text.partition("END OF TERMS")[0].partition("Exhibit A - ")[0]
    [matches] = TemplateIndex(LICENSE_TEMPLATES, 0.8).scan(
        pa.array([f"{prose(1)} {body}"])
    )
    assert [match.license for match in matches] == [name]
    assert matches[0].dice > 0.95 and matches[0].n_words > 1000


@pytest.mark.parametrize(
    "name, relative, old, new",
    [
        ("AGPL-3.0", "GPL-3.0", "GNU General", "GNU Affero General"),
        ("CC-BY-4.0", "CC-BY-SA-4.0", "-ShareAlike", ""),
        ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "ShareAlike", "NonCommercial"),
    ],
)
def test_distinguishes_related_licenses_with_similar_text(name, relative, old, new):
    text = (files("cuadre.llm") / "license_texts" / f"{relative}.txt").read_text(
        encoding="utf-8"
    )
    # Synthetic license text: the related license, renamed and with one passage replaced.
    body = f"{text[:8000]} {prose(1)} {text[8600:]}".replace(old, new)
    [matches] = TemplateIndex(LICENSE_TEMPLATES, 0.8).scan(pa.array([body]))
    assert [match.license for match in matches] == [name]


def test_rejects_template_without_bigrams():
    with pytest.raises(ValueError):
        TemplateIndex({"short": ["free"]}, 0.8)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_exactly_the_documents_with_a_license_notice(spark, sample_books):
    docs_df = read_table(spark, sample_books, "documents")
    expected_df = docs_df.where(
        "text RLIKE '(icensed|Released) under|All rights reserved'"
    )
    actual_df = license_matches(spark, sample_books).where("license IS NOT NULL")
    assert (
        collect_sorted_rows(actual_df, "doc_id")
        == collect_sorted_rows(expected_df, "doc_id")
        != []
    )
