"""Represent documents as sets of word shingles, with each shingle hashed to 64 bits."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_text_batches,
    hash_words,
)
from cuadre.llm.corpus import DOCUMENT_KEY, store, text_hash, texts
from cuadre.operators.joins import skew_join
from cuadre.sources.scratch import release

# Lowercase A-Z and treat only ASCII whitespace as a word delimiter.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)

# Sample this multiple of the number of shingles a near-duplicate is allowed to miss, which is
# enough to prune most documents that have no near-duplicate.
_COUNTED_PER_ALLOWED_MISS = 1.75

Batches = Iterable[pa.RecordBatch]


def shingle_sets(strings: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. Texts of 1 to ``width`` words yield one."""
    word_hashes, word_counts = hash_words(strings, _NORMALIZATION_TABLE)
    offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = splitmix64(word_hashes)
    shingles = padded_hashes[:-width].copy()
    for shift in range(1, width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += padded_hashes[shift : shift - width]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n].view(np.int64))
        for start, n in zip(offsets, counts)
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_shingles]


def compute_shingles(docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Compute ``n_shingles`` and ``fingerprint`` per row, plus ``shingles`` for match candidates.

    A near-duplicate can miss at most ``100 - threshold_pct`` percent of a document's shingles. If
    more than that are unique to the document, it cannot match and its shingle set is omitted.
    Document frequencies are computed on a sample: one hash range, the same for all documents.
    Sampling can let a non-matching document through to the join, but never prunes a true match.
    """
    sample_fraction = min(1.0, _COUNTED_PER_ALLOWED_MISS * (100 - threshold_pct) / 100)
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sample_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = [
                hashes[hashes <= max_hash]
                for hashes in shingle_sets(batch["text"], width)
            ]
            doc_hashes = (
                batch["holder"].to_numpy().repeat([len(hashes) for hashes in sets])
            )
            yield pa.record_batch(
                {"holder": doc_hashes, "shingle": np.concatenate(sets)}
            )

    def build_shingle_records(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(hashes) for hashes in sets])
            max_overlap = sizes - batch["private"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (100 * max_overlap >= threshold_pct * sizes)
            digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
            sets = [
                hashes if keep else None for hashes, keep in zip(sets, is_candidate)
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "n_shingles": sizes,
                    "fingerprint": pa.array(digests, pa.binary()),
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    texts_df = texts(docs, text_hash(docs)).withColumn(
        "holder", F.xxhash64(*DOCUMENT_KEY)
    )
    sampled_df = texts_df.mapInArrow(sample_shingles, "holder long, shingle long")
    doc_frequencies = sampled_df.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("holder").alias("holder")
    )
    unique_counts = (
        doc_frequencies.where("n = 1")
        .groupBy("holder")
        .agg(F.count("*").alias("private"))
    )
    unique_counts = store(unique_counts, "private-shingles")
    shingles_df = skew_join(texts_df, unique_counts, "holder").mapInArrow(
        build_shingle_records,
        "doc_id long, text_hash long, n_shingles long, fingerprint binary, shingles array<long>",
    )
    shingles_df = store(shingles_df, "shingle-sets")
    release(unique_counts)
    return shingles_df
