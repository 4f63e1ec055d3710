"""Language identification by kernel ridge regression with a string kernel.

The kernel is a blended-spectrum presence kernel: the number of distinct character n-grams (up to
a maximum length) shared by two texts, divided by the geometric mean of their n-gram counts.
N-grams are hashed into a fixed-size feature space, so kernels are products of binary matrices.
A one-vs-rest regression per language is solved in the span of a set of landmark texts (the
Nyström method), so the size of the linear system is independent of the number of examples.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import from_binary, split_text_batches, to_binary
from cuadre.llm.corpus import clean_text, store, texts
from cuadre.operators.dedup import top_n_per_key
from cuadre.sources.scratch import release

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_TEXT_BLOCK_SIZE = 64
_FEATURE_BLOCK_SIZE = 4096
_TRAINING_TASKS = 8
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one n-gram weight vector per language.

    ``weights`` is the coefficient-weighted sum of the landmarks' n-gram features. Multiplying a
    text's features by it is equivalent to evaluating the kernel against every landmark and applying
    the coefficients, but the cost is independent of the number of landmarks.
    """

    languages: list[str]
    weights: np.ndarray
    longest_ngram: int


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = 2000,
    landmarks: int = 512,
    longest_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``examples_per_language`` rows per language.

    Examples are sampled by row hash, deduplicated and never truncated. Rows with a null ``lang``
    or no letters are ignored; if no rows remain, the model has no languages. The ``landmarks``
    are split evenly across languages.
    """
    labelled_df = texts(docs, docs["lang"].cast("string")).where(
        F.col("lang").isNotNull()
    )
    labelled_df = labelled_df.where(F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(landmarks + 1).collect()
    )
    if len(lang_counts) > landmarks:
        raise ValueError("there are more languages than landmarks")
    languages = sorted(lang_counts)
    if not languages:
        return LanguageModel(
            [], np.zeros((_NUM_FEATURES, 0), np.float32), longest_ngram
        )

    sampled_df = _sample_examples(labelled_df, lang_counts, examples_per_language)
    examples_df = store(_with_ngrams(sampled_df, longest_ngram), "language-examples")
    landmark_table = examples_df.where(
        F.col("place") <= landmarks // len(languages)
    ).toArrow()
    basis = _to_packed_matrix(
        landmark_table.sort_by([("lang", "ascending"), ("place", "ascending")])[
            "ngrams"
        ]
    )
    weights = _fit_weights(examples_df, basis, languages, ridge)
    release(examples_df)
    return LanguageModel(languages, weights, longest_ngram)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1] to each row, based only on its full text.

    The score is the top language's share of the positive regression outputs. Ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. Existing columns with these names are overwritten;
    other columns and duplicate rows are preserved. Empty input yields empty output.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages, which
    filters out mixed-language and unrecognisable texts.
    """
    prediction = _predict_language(docs, model)
    is_allowed = prediction["lang"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def ngram_presence(strings: pa.Array, longest_ngram: int) -> np.ndarray:
    """Return a binary matrix of hashed n-gram features, one row per lowercased, space-padded text."""
    features = np.zeros((len(strings), _NUM_FEATURES), np.uint8)
    for row, text in zip(features, pc.utf8_lower(strings).to_pylist()):
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(longest_ngram):
            hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
            row[(hashes >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)] = 1
    return features


def presence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between two sets of texts given as bit-packed feature rows."""
    shared_counts = sum(
        a @ b.T for a, b in zip(_iter_column_blocks(left), _iter_column_blocks(right))
    )
    return shared_counts / np.outer(_row_norms(left), _row_norms(right))


def _sample_examples(
    labelled_df: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Downsample each language map-side, so only about ``max_examples`` of its texts are shuffled."""
    cutoffs = [
        min(1.0, 1.2 * max_examples / count) * _SAMPLING_BUCKETS
        for count in lang_counts.values()
    ]
    cutoff = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(cutoffs))[F.col("lang")]
    sampled_df = labelled_df.where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLING_BUCKETS)) < cutoff
    )
    distinct_df = sampled_df.select("lang", "text").distinct()
    return top_n_per_key(
        distinct_df, ["lang"], [F.xxhash64("text")], max_examples, "place"
    )


def _with_ngrams(examples_df: DataFrame, longest_ngram: int) -> DataFrame:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, max_rows=_TEXT_BLOCK_SIZE):
            bits = np.packbits(ngram_presence(block["text"], longest_ngram), axis=1)
            ngrams = to_binary(bits.ravel(), np.full(len(bits), bits.shape[1]))
            yield block.select(["lang", "place"]).append_column("ngrams", ngrams)

    return examples_df.mapInArrow(
        extract_features, "lang string, place int, ngrams binary"
    )


def _fit_weights(
    examples_df: DataFrame, basis: np.ndarray, languages: list[str], ridge: float
) -> np.ndarray:
    """Solve the normal equations on an executor, so the driver collects only the weights.

    Each partition computes a partial sum of ``[K.T @ K | K.T @ Y]``, where ``K`` is the kernel
    matrix between examples and landmarks and ``Y`` holds the one-hot labels.
    """
    broadcast_basis = examples_df.sparkSession.sparkContext.broadcast(basis)
    shape = (len(basis), len(basis) + len(languages))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = presence_kernel(
                _to_packed_matrix(batch["ngrams"]), broadcast_basis.value
            )
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            total += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        yield pa.record_batch({"sums": [total.tobytes()]})

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = broadcast_basis.value
        partial_sums = pa.Table.from_batches(batches).sort_by("task")
        total = sum(
            np.frombuffer(partial_sum.as_py()).reshape(shape)
            for partial_sum in partial_sums["sums"]
        )
        gram, targets = np.hsplit(total, [len(basis)])
        coefficients = np.linalg.lstsq(
            gram + ridge * presence_kernel(basis, basis), targets
        )[0]
        scaled_coefficients = (coefficients / _row_norms(basis)[:, None]).astype(
            np.float32
        )
        weights = np.vstack(
            [block.T @ scaled_coefficients for block in _iter_column_blocks(basis)]
        )
        yield pa.record_batch({"weights": [weights.tobytes()]})

    partial_sums_df = examples_df.repartition(_TRAINING_TASKS).mapInArrow(
        sum_partition, "sums binary"
    )
    partial_sums_df = partial_sums_df.withColumn(
        "task", F.spark_partition_id()
    ).repartition(1)
    (solution,) = partial_sums_df.mapInArrow(solve, "weights binary").collect()
    broadcast_basis.destroy()
    return (
        np.frombuffer(solution.weights, np.float32)
        .reshape(_NUM_FEATURES, len(languages))
        .copy()
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages
    longest_ngram = model.longest_ngram

    @F.arrow_udf("lang string, score double")
    def predict(strings: pa.Array) -> pa.Array:
        outputs = []
        for block in split_text_batches(
            [pa.record_batch({"text": strings})], max_rows=_TEXT_BLOCK_SIZE
        ):
            features = ngram_presence(block["text"], longest_ngram)
            outputs.append(features.astype(np.float32) @ broadcast_weights.value)
        outputs = np.vstack(outputs).astype(np.float64)
        clipped = np.maximum(outputs, 0)
        confidence = clipped.max(axis=1) / np.maximum(
            clipped.sum(axis=1), np.finfo(float).tiny
        )
        has_letter = pc.match_substring_regex(strings, r"\pL")
        lang = pc.if_else(
            has_letter, pa.array(languages).take(outputs.argmax(1)), UNDETERMINED
        )
        score = pc.if_else(has_letter, confidence.round(4), 0.0)
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    return predict(clean_text(docs))


def _to_packed_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(column, "u1")[0].reshape(-1, _NUM_FEATURES // 8)


def _iter_column_blocks(packed: np.ndarray) -> Iterator[np.ndarray]:
    for block in np.hsplit(packed, _NUM_FEATURES // _FEATURE_BLOCK_SIZE):
        yield np.unpackbits(block, axis=1).astype(np.float32)


def _row_norms(packed: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(packed).sum(axis=1))
