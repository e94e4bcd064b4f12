"""Tests for vectorized word splitting, dictionary encoding and hashing."""

from itertools import islice

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quaymart.llm import frames
from quaymart.llm.arrays import hash_bytes
from quaymart.llm.words import TokenizedTexts
from tests.comparing import collect_sorted_rows
from tests.llm.texts import to_binary_array, ascii_lowercase, split_on_whitespace

TEXTS = st.lists(st.text("abAB \n\té\0", max_size=30), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 40))
def test_window_codes_and_hashes_match_iff_words_match(texts, window_size):
    tokenized = TokenizedTexts(to_binary_array(["skipped", *texts])[1:], lower=True)
    expected_words = [split_on_whitespace(ascii_lowercase(text)) for text in texts]
    assert [word.decode() for word in tokenized.values.to_pylist()] == sum(
        expected_words, []
    )
    assert tokenized.counts.tolist() == list(map(len, expected_words))
    windows = [
        tuple(text[start : start + window_size])
        for text in expected_words
        for start in range(len(text))
    ]
    codes_by_window = {
        window: code for code, window in enumerate(dict.fromkeys(windows))
    }
    assert tokenized.window_codes(window_size).tolist() == [
        codes_by_window[window] for window in windows
    ]
    hashes = next(islice(tokenized.window_hashes(), window_size - 1, None)).tolist()
    assert len(set(hashes)) == len(set(zip(hashes, windows))) == len(codes_by_window)


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=40), unique=True))
def test_hash_covers_entire_value_and_ignores_adjacent_values(values):
    batch_hashes = hash_bytes(pa.array(values, pa.binary()))
    assert batch_hashes.tolist() == [
        hash_bytes(pa.array([value]))[0] for value in values
    ]
    assert len(np.unique(batch_hashes)) == len(values)


def test_undersized_bitmap_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "SIEVE_BITS", 256)
    candidate_rows, unmatched_rows = (
        collect_sorted_rows(df)
        for df in frames.split_by_bitmap_filter(
            spark.range(1000), "id", spark.range(0, 1000, 10)
        )
    )
    assert sorted(candidate_rows + unmatched_rows) == [
        (row_id,) for row_id in range(1000)
    ]
    assert len(unmatched_rows) > 500 and all(
        row_id % 10 for (row_id,) in unmatched_rows
    )


def test_aliased_frame_restores_edge_case_column_names(spark):
    input_df = spark.range(1).selectExpr(
        "1 AS `a.b`", "2 AS twice", "3 AS twice", "4 AS Result", "5 AS _carried_0"
    )
    aliased = frames.AliasedFrame(input_df)
    restored_df = aliased.restore(
        aliased.rows, result=aliased.rows[0] + 10, added=aliased.rows[1]
    )
    assert restored_df.columns == [
        "a.b",
        "twice",
        "twice",
        "result",
        "_carried_0",
        "added",
    ]
    assert tuple(restored_df.first()) == (1, 2, 3, 11, 5, 2)
