"""Byte-level BPE tokenization that applies merges to the distinct words of a corpus.

A word is one match of the split pattern. Instead of merging each occurrence, all words are
concatenated under an inverted index from adjacent pairs to their positions, and every merge is
applied to all its positions in rank order. The most frequent words in the corpus are encoded once
and broadcast as a dictionary of bounded size. Rarer words are encoded within the block of texts
where they occur, so no text is shuffled and the token ids do not depend on the dictionary.

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import (
    from_binary,
    concat_binary_segments,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
    to_binary,
)
from cuadre.llm.corpus import store, texts
from cuadre.llm.splitting import SPLIT_PATTERN, Splitter, make_splitter

_MAX_DICTIONARY_WORD_LENGTH = 32
_BLOCK_BYTES = 4 << 20
_WORD_COUNT_BUFFER_MB = 24
_DECODE_BATCH_ROWS = 128
_MISSING = -1

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.partition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({b64decode(token): int(rank) for token, _, rank in lines}, pattern)

    def merges(self) -> dict[tuple[int, int], int]:
        """Map each mergeable pair of token ids to the id of the merged token."""
        return {
            (self.ranks[token[:i]], self.ranks[token[i:]]): rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dictionary_size: int = 1_000_000
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``token_ids``, treating special tokens as plain text.

    Null or empty text produces no token ids. Texts are never truncated, and ties between pairs
    are merged leftmost first. Duplicate rows and rows with a null id each produce an output row.
    Other columns are not read, and empty input produces an empty result.
    """
    text_df = texts(docs)
    encoder = _make_encoder(text_df, vocabulary, dictionary_size)
    return text_df.mapInArrow(encoder, "doc_id long, token_ids binary")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` bytes for each row.

    ``decoded`` is null if the token ids are null, truncated, or not all in the vocabulary.
    """
    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
    return tokens_df.mapInArrow(
        _make_decoder(vocabulary), "doc_id long, token_ids binary, decoded binary"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, dictionary_size: int = 1_000_000
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    text_df = texts(docs)
    encoder = _make_encoder(text_df, vocabulary, dictionary_size)
    decoder = _make_decoder(vocabulary)
    return text_df.mapInArrow(
        lambda batches: decoder(encoder(batches)),
        "doc_id long, token_ids binary, decoded binary",
    )


def apply_bpe_merges(
    words: Sequence[bytes], ranks: dict[bytes, int], merges: dict[tuple[int, int], int]
) -> list[bytes]:
    """Return the packed token ids of each word. A word that is already a token is not split.

    The inverted index maps each merged token to the positions of the pairs that produce it. Stale
    entries are skipped when popped (lazy deletion), so a merge updates only its two neighbors.
    """
    byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
    word_tokens = [
        [ranks[word]] if word in ranks else [byte_ranks[b] for b in word]
        for word in words
    ]
    word_offsets = lengths_to_offsets([len(word) + 1 for word in word_tokens])
    tokens = [token for word in word_tokens for token in (_MISSING, *word)] + [_MISSING]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))

    positions_by_rank: dict[int, list[int]] = {}
    for position, rank in enumerate(map(merges.get, pairwise(tokens))):
        if rank is not None:
            positions_by_rank.setdefault(rank, []).append(position)
    rank_heap = list(positions_by_rank)
    heapify(rank_heap)

    while rank_heap:
        rank = rank_heap[0]
        left = heappop(positions_by_rank[rank])
        if not positions_by_rank[rank]:
            del positions_by_rank[heappop(rank_heap)]
        right = next_pos[left]
        if merges.get((tokens[left], tokens[right])) != rank:
            continue
        tokens[left], tokens[right] = rank, _MISSING
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for position in (prev_pos[left], left):
            new_rank = merges.get((tokens[position], tokens[next_pos[position]]))
            if new_rank in positions_by_rank:
                heappush(positions_by_rank[new_rank], position)
            elif new_rank is not None:
                positions_by_rank[new_rank] = [position]
                heappush(rank_heap, new_rank)

    ids = np.array(tokens, np.int64)
    byte_offsets = (4 * lengths_to_offsets(ids != _MISSING)[word_offsets]).tolist()
    packed = ids[ids != _MISSING].astype("<u4").tobytes()
    return [packed[start:end] for start, end in pairwise(byte_offsets)]


def _make_encoder(
    text_df: DataFrame, vocabulary: Vocabulary, dictionary_size: int
) -> Callable[[Batches], Batches]:
    sc = text_df.sparkSession.sparkContext
    splitter = make_splitter(vocabulary.pattern)
    bpe_tables_bc = sc.broadcast((vocabulary.ranks, vocabulary.merges()))

    def tokenize(words: pa.Array) -> pa.Array:
        return pa.array(
            apply_bpe_merges(words.to_pylist(), *bpe_tables_bc.value), pa.binary()
        )

    def encode_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("token_ids", tokenize(batch["word"]))
            for batch in batches
        )

    frequent_df = _get_frequent_words(text_df, splitter, dictionary_size)
    frequent_df = frequent_df.repartition(sc.defaultParallelism)
    dictionary = frequent_df.mapInArrow(
        encode_words, "word binary, token_ids binary"
    ).toArrow()
    dictionary_bc = sc.broadcast(dictionary)

    def encode_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        known_words, known_ids = (
            column.combine_chunks() for column in dictionary_bc.value.columns
        )
        for block in split_text_batches(batches, _BLOCK_BYTES):
            words, word_counts = splitter(block["text"])
            words = words.dictionary_encode()
            lookup = np.full(len(words.dictionary) + 1, -1)
            known_idx = (
                pc.index_in(known_words, words.dictionary).fill_null(-1).to_numpy()
            )
            lookup[known_idx] = np.arange(len(known_words))
            rare_idx = np.flatnonzero(lookup[:-1] < 0)
            lookup[rare_idx] = len(known_words) + np.arange(len(rare_idx))
            ids = pa.concat_arrays(
                [known_ids, tokenize(words.dictionary.take(rare_idx))]
            )
            token_ids = concat_binary_segments(
                ids.take(lookup[words.indices.to_numpy()]), word_counts
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "token_ids": token_ids})

    return encode_texts


def _get_frequent_words(
    text_df: DataFrame, splitter: Splitter, max_words: int
) -> DataFrame:
    """Return up to ``max_words`` short, repeated words, in whole frequency bands, highest first."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        blocks = (
            splitter(block["text"])[0] for block in split_text_batches(batches, 1 << 20)
        )
        while words := list(islice(blocks, _WORD_COUNT_BUFFER_MB)):
            counts = pc.value_counts(pa.chunked_array(words))
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    partial_counts_df = text_df.select("text").mapInArrow(
        count_words, "word binary, count long"
    )
    short_words_df = partial_counts_df.where(
        F.octet_length("word") <= _MAX_DICTIONARY_WORD_LENGTH
    )
    counts_df = (
        short_words_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where("count > 1")
    )
    banded_df = store(
        counts_df.select("word", F.floor(8 * F.log2("count")).alias("band")), "words"
    )
    band_sizes = banded_df.groupBy("band").count().collect()
    top_bands = [
        band
        for band, _ in band_sizes
        if sum(n for other, n in band_sizes if other >= band) <= max_words
    ]
    return banded_df.where(F.col("band").isin(top_bands)).select("word")


def _make_decoder(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    unknown_id = max(vocabulary.ranks.values()) + 1
    token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = [token_by_id.get(rank, b"") for rank in range(unknown_id + 1)]
    is_known = np.array([rank in token_by_id for rank in range(unknown_id + 1)])
    token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
    token_sizes = np.array([len(token) for token in tokens], np.int32)

    def decode_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        token_offsets = lengths_to_offsets(token_sizes)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                block = batch.slice(start, _DECODE_BATCH_ROWS)
                remainder = pc.bit_wise_and(pc.binary_length(block["token_ids"]), 3)
                is_aligned = pc.equal(remainder, 0).fill_null(False)
                ids, counts = from_binary(
                    pc.if_else(is_aligned, block["token_ids"], b""), "<u4"
                )
                ids = np.minimum(ids, unknown_id)
                row_offsets = lengths_to_offsets(counts)
                lengths = np.diff(lengths_to_offsets(token_sizes[ids])[row_offsets])
                decoded = to_binary(
                    token_bytes[concat_ranges(token_offsets[ids], token_sizes[ids])],
                    lengths,
                )
                is_valid = pc.and_(
                    is_aligned,
                    np.diff(lengths_to_offsets(~is_known[ids])[row_offsets]) == 0,
                )
                yield block.append_column(
                    "decoded", pc.if_else(is_valid, decoded, None)
                )

    return decode_rows
