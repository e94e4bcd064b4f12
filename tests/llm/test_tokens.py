"""Tests for byte-pair encoding (BPE), using tiktoken as the reference implementation."""

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaymart.llm.queries import RANK_FILE, read_table, token_round_trip
from quaymart.llm.tokens import lexicon
from quaymart.llm.tokens.codec import decode, encode
from quaymart.llm.tokens.splitting import PRETOKENIZER_PATTERN, split_words
from quaymart.llm.tokens.vocabulary import Vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, to_binary_array, table

EDGE_CASE_CHARS = "'''stremlvdS    \n\t\r\x1c\x85\u00a0\u2003\u200b19²Ⅳ٣.!é漢😀\u0301"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(RANK_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.text(st.sampled_from(EDGE_CASE_CHARS), max_size=25), max_size=5))
def test_split_words_matches_pretokenizer_regex(texts):
    words, offsets = split_words(to_binary_array(texts))
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


def test_sample_matches_tiktoken_and_round_trips(spark, sample, library):
    def compute_count_and_digests(text):
        token_ids = library.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = collect_sorted_rows(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(token_round_trip(spark, sample)) == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in documents
    ]


@pytest.mark.parametrize("lexicon_bytes", [0, 20_000])
def test_edge_cases_and_long_words_match_tiktoken_regardless_of_lexicon_size(
    spark, vocabulary, library, lexicon_bytes
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "I'm sure they'll say 'twas <|endoftext|>",
        *(
            "a" * 100_001,
            "=" * 5000 + " " * 5000,
            "ab" * 3000,
            "".join(rng.choices("aabn", k=6000)),
        ),
        "word " * 10**5,
        *("".join(rng.choices(EDGE_CASE_CHARS, k=60)) for _ in range(100)),
        *(
            b"".join(rng.choices(vocabulary.pieces, k=60)).decode(errors="ignore")
            for _ in range(500)
        ),
    ]
    encoded_df = encode(
        table(spark, enumerate(texts)).selectExpr("*", "1 AS token_ids"),
        vocabulary,
        lexicon_bytes,
    )
    actual = collect_sorted_rows(
        encoded_df.select(
            "doc_id", "token_ids", decode(F.col("token_ids"), vocabulary).alias("bytes")
        )
    )
    assert actual == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_lexicon_lookup_compares_bytes_on_hash_collision(tmp_path, monkeypatch):
    monkeypatch.setattr(
        lexicon,
        "hash_bytes",
        lambda words: np.array(list(map(len, words.to_pylist())), np.uint64),
    )
    monkeypatch.setattr(lexicon.SparkFiles, "get", lambda name: str(tmp_path / name))
    pages = {
        "long": {b" three": [3, 4]},
        "empty": {},
        "short": {b" two": [2], b"one": [1]},
    }
    for name, ids_by_word in pages.items():
        entries = pa.record_batch(
            [list(ids_by_word), pa.array(ids_by_word.values(), pa.list_(pa.int32()))],
            ["word", "ids"],
        )
        (tmp_path / name).write_bytes(
            b"".join(
                row["page"][0].as_py() + b"\n" for row in lexicon.pack_page([entries])
            )
        )
    segments_per_text = (
        lexicon.Lexicon(list(pages))
        .stretches(to_binary_array(["one two six three eleven", ""]))
        .to_pylist()
    )
    actual = [
        [tuple(segment.values()) for segment in segments]
        for segments in segments_per_text
    ]
    assert actual == [
        [([1, 2], b" six"), ([3, 4], b" eleven"), ([], None)],
        [([], None)],
    ]


def test_handles_invalid_utf8_unknown_ids_and_empty_input(spark, vocabulary, library):
    assert encode(table(spark, []), vocabulary).isEmpty()
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert encode(
        invalid_utf8_df, vocabulary
    ).first().token_ids == library.encode_ordinary("a\ufffdb")
    ids_df = table(spark, [([-1, 10**6],), (None,)], "ids array<int>")
    assert collect_sorted_rows(
        ids_df.select(decode(F.col("ids"), vocabulary).alias("bytes"))
    ) == [("\ufffd".encode() * 2,), (None,)]


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="token 256"):
        assert Vocabulary((*(bytes([byte]) for byte in range(256)), b"abc")).merges
