"""Detect license texts and notices using the Dice coefficient over word bigrams.

Texts and templates get the same normalisation: NFKC, lowercasing, punctuation removal and mapping
of British spellings. A passage is any contiguous span of words in a text. With ``p`` bigrams in the
passage, ``t`` in a template and ``s`` in their multiset intersection, the coefficient is
``2s / (p + t)``.

To reach a coefficient ``d``, ``s`` must be at least ``t * d / (2 - d)`` and ``p`` at most
``t * (2 - d) / d``. The first bound prunes most templates for a given text, and the second limits
the candidate passages for the remaining ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import lengths_to_offsets, split_text_batches
from cuadre.llm.corpus import texts
from cuadre.llm.license_templates import LICENSE_TEMPLATES

# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}
_EPSILON = 1e-9


class Match(NamedTuple):
    license: str
    dice: float
    first_word: int
    n_words: int


class TemplateIndex:
    """An index of license templates, stored as a template-by-bigram count matrix."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_dice: float):
        entries = sorted(
            (name, text) for name, variants in templates.items() for text in variants
        )
        self._names = [name for name, _ in entries]
        self._min_dice = min_dice - _EPSILON
        template_texts = pa.array([text for _, text in entries], pa.string())
        template_words = tokenize_normalized(template_texts)[0].to_pylist()
        vocabulary = sorted(
            {*template_words, *_SPELLING_VARIANTS, *_SPELLING_VARIANTS.values()}
        )
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        self._words = pa.array(vocabulary)
        self._same_as = np.array(
            [
                *(
                    word_to_id[_SPELLING_VARIANTS.get(word, word)]
                    for word in vocabulary
                ),
                -1,
            ]
        )
        codes, template_indices, _ = self._known_pairs(template_texts)
        self._bigrams, bigram_ids = np.unique(codes, return_inverse=True)
        self._counts = np.zeros((len(entries), len(self._bigrams)), np.int16)
        np.add.at(self._counts, (template_indices, bigram_ids), 1)
        if not entries or not self._counts.any(axis=1).all():
            raise ValueError("give at least one template, each of at least two words")

    def scan(self, strings: pa.Array) -> list[list[Match]]:
        """Return the non-overlapping matches for each text, best first."""
        codes, text_indices, positions = self._known_pairs(strings)
        bigram_ids = np.searchsorted(self._bigrams, codes) % len(self._bigrams)
        is_indexed = self._bigrams[bigram_ids] == codes
        bigram_ids = bigram_ids[is_indexed]
        text_indices = text_indices[is_indexed]
        positions = positions[is_indexed]

        matches_by_text = defaultdict(list)
        for name, counts in zip(self._names, self._counts):
            min_overlap = ceil(counts.sum() * self._min_dice / (2 - self._min_dice))
            hits = np.flatnonzero(counts[bigram_ids])
            hits = hits[
                np.bincount(text_indices[hits])[text_indices[hits]] >= min_overlap
            ]
            if len(hits):
                for text_idx, *match in self._passages(
                    counts, bigram_ids[hits], text_indices[hits], positions[hits]
                ):
                    matches_by_text[text_idx].append(Match(name, *match))
        return [
            _select_non_overlapping_matches(matches_by_text[text_idx])
            for text_idx in range(len(strings))
        ]

    def _known_pairs(
        self, strings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code, text index and word position of each bigram of in-vocabulary words."""
        words, text_indices = tokenize_normalized(strings)
        word_ids = self._same_as[
            pc.index_in(words, self._words).fill_null(-1).to_numpy()
        ]
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0)
            & (word_ids[1:] >= 0)
            & (text_indices[:-1] == text_indices[1:])
        )
        text_offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(strings))
        )
        codes = word_ids[starts] * len(self._words) + word_ids[starts + 1]
        return codes, text_indices[starts], starts - text_offsets[text_indices[starts]]

    def _passages(
        self,
        counts: np.ndarray,
        bigram_ids: np.ndarray,
        text_indices: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[tuple[int, float, int, int]]:
        """Return the text index, Dice score, start and word count of the best passage from each hit.

        A hit is an occurrence of one of the template's bigrams. Optimal passages start and end on
        a hit, so all candidates are extended together, one hit per step. Passages scoring below
        ``min_dice`` are dropped.
        """
        template_size = int(counts.sum())
        n_hits = len(bigram_ids)
        max_length = floor(template_size * (2 - self._min_dice) / self._min_dice)

        # Clip each bigram's count to its count k in the template: a hit adds no overlap if the
        # passage also contains that bigram's k-th previous occurrence (`kth_previous`, -1 if none).
        order = np.argsort(bigram_ids, kind="stable")
        lag_ranks = np.arange(n_hits) - counts[bigram_ids[order]]
        lag_hits = order[np.maximum(lag_ranks, 0)]
        kth_previous = np.empty(n_hits, np.int64)
        is_same_bigram = (lag_ranks >= 0) & (bigram_ids[lag_hits] == bigram_ids[order])
        kth_previous[order] = np.where(is_same_bigram, lag_hits, -1)

        best_dice = np.zeros(n_hits)
        best_length = np.zeros(n_hits, int)
        overlap = np.zeros(n_hits, int)
        starts = np.arange(n_hits)
        for step in range(min(max_length, n_hits)):
            starts = starts[starts + step < n_hits]
            lengths = positions[starts + step] - positions[starts] + 1
            in_bounds = (text_indices[starts + step] == text_indices[starts]) & (
                lengths <= max_length
            )
            starts = starts[in_bounds]
            lengths = lengths[in_bounds]
            if not len(starts):
                break
            overlap[starts] += kth_previous[starts + step] < starts
            dice = 2 * overlap[starts] / (lengths + template_size)
            improved = dice > best_dice[starts]
            best_dice[starts[improved]], best_length[starts[improved]] = (
                dice[improved],
                lengths[improved],
            )
        is_match = best_dice >= self._min_dice
        return zip(
            *(
                column[is_match].tolist()
                for column in (text_indices, best_dice, positions, best_length + 1)
            )
        )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, all ``matches``, and the best match's ``license`` and ``dice``.

    ``templates`` maps each license to its text variants. A match holds the ``license``, its
    ``dice`` score, and its ``first_word`` (0-based) and ``n_words`` in the normalised text.
    Overlapping matches are resolved by keeping the highest ``n_words * dice**2``, with ties
    broken by position and then by license name.

    Texts are scanned in full, regardless of length, without a shuffle. Null, empty and unmatched
    texts get empty ``matches`` and a null ``license`` and ``dice``. Every input row produces one
    output row, including duplicates and rows with a null id. Other columns are not read. Empty
    input yields empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    index = TemplateIndex(templates, min_dice)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = zip(Match._fields, [pa.string(), pa.float64(), pa.int64(), pa.int64()])
        matches_type = pa.list_(pa.struct(fields))
        for block in split_text_batches(batches, 4 << 20):
            matches = pa.array(index.scan(block["text"]), matches_type)
            yield pa.record_batch({"doc_id": block["doc_id"], "matches": matches})

    match_schema = "struct<license string, dice double, first_word long, n_words long>"
    scanned_df = texts(docs).mapInArrow(
        scan_partition, f"doc_id long, matches array<{match_schema}>"
    )
    best_match = F.get("matches", 0)
    return scanned_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def tokenize_normalized(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase alphanumeric tokens of all texts and each token's source text index."""
    normalized = pc.utf8_lower(pc.utf8_normalize(strings, "NFKC"))
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(normalized, r"[^\pL\pN ]+", " ")
    )
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def _select_non_overlapping_matches(matches: list[Match]) -> list[Match]:
    covered_positions, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.n_words * m.dice**2, m.first_word, m.license)
    ):
        span = range(match.first_word, match.first_word + match.n_words)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return selected
