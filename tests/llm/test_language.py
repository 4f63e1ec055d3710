import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuadre.llm.corpus import read_table
from cuadre.llm.language import (
    identify_language,
    filter_by_language,
    ngram_presence,
    presence_kernel,
    train_language_model,
)
from cuadre.llm.queries import language_predictions
from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import collect_sorted_rows

# Syllables for three synthetic test languages.
SYLLABLES = {"aa": "ka lo mi nu te", "bb": "ak ol im un et", "cc": "да не по ру ск"}


def generate_text(language, seed, num_words=30):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, n), lang)
        for n, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 20)
    ]
    unusable_rows = [
        (900, None, "dd"),
        (901, "123", "dd"),
        (902, generate_text("aa", 1), None),
        rows[0],
    ]
    return train_language_model(
        documents(spark, rows + unusable_rows), 40, landmarks=30
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        text = f" {text.lower()} "
        return {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }

    texts = ["Banana", "ananá 😀", ""]
    bits = np.packbits(ngram_presence(pa.array(texts), 3), axis=1)
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert presence_kernel(bits, bits) == pytest.approx(np.array(expected))


def test_classifies_unseen_texts_regardless_of_existing_label(spark, model):
    true_labels = list(SYLLABLES) * 10
    rows = [
        (n, generate_text(lang, -n, 6), "wrong") for n, lang in enumerate(true_labels)
    ]
    rows.append((99, "1 " * 40_000 + generate_text("cc", 0)))
    predictions = collect_sorted_rows(
        identify_language(documents(spark, rows), model), "doc_id", "lang_pred"
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for _, lang in predictions] == [*true_labels, "cc"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, "12 + 3 😀")])
    predictions_df = identify_language(docs_df, model)
    assert (
        predictions_df.columns == docs_df.columns
        and predictions_df.count() == docs_df.count()
    )
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_filter_drops_mixed_undetermined_and_excluded_languages(spark, model):
    mixed_text = " ".join(generate_text(lang, 1) for lang in SYLLABLES)
    docs_df = documents(
        spark,
        enumerate(
            [generate_text("aa", 0), generate_text("bb", 0), mixed_text, "42", None]
        ),
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, model), "doc_id", "score"
    ) == [(0, "mine"), (1, "mine")]
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["bb"]), "doc_id"
    ) == [(1,)]


def test_training_does_not_collect_normal_equations_to_driver(spark):
    rows = [
        (n, generate_text(lang, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 200)
    ]
    docs_df = documents(spark, rows)
    tracemalloc.start()
    try:
        trained_model = train_language_model(docs_df, landmarks=512)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        identify_language(docs_df, trained_model).where("lang != lang_pred").count()
        == 0
    )
    assert peak_bytes < 10 << 20


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    predictions_df = identify_language(
        documents(spark, [(1, "some text")]), empty_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_language(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_books):
    held_out_df = language_predictions(spark, sample_books).where("held_out")
    labelled_df = held_out_df.join(
        read_table(spark, sample_books, "documents"), "doc_id"
    )
    total, correct = labelled_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert 150 < total < 250 and correct >= 0.98 * total
