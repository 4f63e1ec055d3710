from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm.bpe import Vocabulary, decode, encode, apply_bpe_merges, round_trip
from cuadre.llm.corpus import read_table
from cuadre.llm.queries import token_round_trips, get_tokenizer_path
from cuadre.llm.splitting import SPLIT_PATTERN, make_splitter
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_sorted_rows

SPLITTER = make_splitter(SPLIT_PATTERN)
SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("'stremvldS 1٣.\n\t\x1c\x85\u00a0é\u0301中😀", max_size=12), max_size=4
    )
)
def test_character_class_splitter_matches_regex(texts):
    words, counts = SPLITTER(pa.array(texts, pa.string()))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert words.to_pylist() == [
        word.encode() for text_words in expected for word in text_words
    ]
    assert counts.tolist() == list(map(len, expected))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=20), max_size=5),
)
def test_bpe_merges_match_tiktoken_for_any_rank_order(tokens, words):
    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    vocab = Vocabulary(ranks, ".+")
    encoded = apply_bpe_merges([word.encode() for word in words], ranks, vocab.merges())
    assert encoded == list(map(make_tiktoken_encoder(vocab), words))


@pytest.mark.parametrize(
    "pattern, dictionary_size",
    [(SPLIT_PATTERN, 0), (SPLIT_PATTERN, 300), (r"\S+|\s", 10_000)],
)
def test_edge_case_encoding_matches_tiktoken(
    spark, vocabulary, pattern, dictionary_size
):
    vocabulary = Vocabulary(vocabulary.ranks, pattern)
    rows = [
        (1, "It's <|endoftext|>  they'LL\r\n\n \x1c\x1f 12½ "),
        (2, prose(2)),
        *make_edge_case_rows(),
    ]
    decoded_df = decode(
        encode(documents(spark, rows), vocabulary, dictionary_size), vocabulary
    )
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert_same_rows(
        decoded_df.collect(),
        [
            (doc_id, reference_encode(text), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_invalid_token_ids_decode_to_null(spark):
    token_ids = [b"a\0\0\0b\0\0\0", None, b"a\0\0", b"a\0\0\0\xff\xff\xff\xff", b""]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_ids)), "doc_id long, token_ids binary"
    )
    decoded = collect_sorted_rows(
        decode(encoded_df, Vocabulary(SINGLE_BYTE_VOCAB)), "doc_id", "decoded"
    )
    assert decoded == list(enumerate([b"ab", None, None, None, b""]))


def test_rejects_vocabulary_missing_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert round_trip(documents(spark, []), vocabulary).collect() == []


def test_query_returns_token_count_and_hashes_for_every_document(
    spark, sample_books, vocabulary
):
    reference_encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (
            doc_id,
            len(token_ids) // 4,
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in collect_sorted_rows(
            read_table(spark, sample_books, "documents"), "doc_id", "text"
        )
        for token_ids in [reference_encode(text)]
    ]
    assert collect_sorted_rows(token_round_trips(spark, sample_books)) == expected
