"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest

from quaymart.llm import decontamination
from quaymart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from quaymart.llm.queries import contamination
from quaymart.llm.window_set import WindowSet
from tests.comparing import assert_matches_definition, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    generate_words,
    ascii_lowercase,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window_size):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(window_size, len(tokenize(item_text)))
        ngrams = {
            tuple(tokenize(item_text)[i : i + size])
            for i in range(len(tokenize(item_text)) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_sample_matches_sql_definition(spark, sample):
    assert_matches_definition(contamination(spark, sample), "contamination", sample)


@pytest.mark.parametrize(
    "block_bytes", [10**6, 150], ids=["one block", "several blocks"]
)
def test_detects_overlapping_short_and_edge_case_items(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", block_bytes)
    rng = random.Random(4)

    def make_random_text(n_words):
        return "".join(
            rng.choice("abAcdé7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, make_random_text(rng.randint(3, 9))) for item_id in range(2, 22)]
    items += [
        (30, None),
        (31, "?!"),
        (32, "ONE"),
        (None, "😀 😀"),
        items[0],
        (items[1][0], "école"),
    ]
    texts = [
        *(make_random_text(rng.randint(1, 80)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        "x " * 100_000 + "one",
    ]
    documents = [*enumerate(texts), (0, texts[0]), (None, "one")]
    name_collision_df = table(spark, documents).selectExpr(
        "*", "'old' AS n_hit", "0 AS hits"
    )
    actual_df = find_contamination(
        name_collision_df, table(spark, items, ITEM_SCHEMA), window=5
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5), 0)
        for doc_id, text in [documents[0], *documents[:-2], documents[-1]]
    ]
    assert (
        collect_sorted_rows(
            actual_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "hits"
        )
        == expected
    )


def test_removes_contaminated_spans_and_documents(spark):
    filler = " ".join(generate_words(random.Random(5), 38))
    texts = [
        "Où? Secret ANSWER, then secret\nanswer",
        f"{filler} secret answer",
        f"x {filler} secret answer",
        None,
    ]
    documents = table(spark, enumerate(texts))
    benchmark = table(spark, [(1, "secret answer")], ITEM_SCHEMA)
    expected_texts = ["Où? , then ", f"{filler} ", f"x {filler} ", None]
    assert collect_sorted_rows(remove_contaminated_spans(documents, benchmark)) == list(
        enumerate(expected_texts)
    )
    assert collect_sorted_rows(drop_contaminated(documents, benchmark)) == [
        (2, texts[2]),
        (3, None),
    ]


def test_empty_tables(spark):
    assert collect_sorted_rows(
        drop_contaminated(table(spark, [(1, "text")]), table(spark, [], ITEM_SCHEMA))
    ) == [(1, "text")]
    assert find_contamination(
        table(spark, []), table(spark, [(1, "text")], ITEM_SCHEMA)
    ).isEmpty()


def test_hash_collision_is_not_a_match():
    windows = WindowSet.of(pa.array(["1"]), to_binary_array(["red green blue"]), 3)
    colliding = replace(
        windows, words=to_binary_array(["red", "green", "pink"]).cast(pa.large_binary())
    )
    no_spans = pa.nulls(
        1, pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()}))
    )
    hits = [
        window_set.scan(to_binary_array(["red green blue"]), no_spans)[0][
            "n_hit"
        ].as_py()
        for window_set in (windows, colliding)
    ]
    assert hits == [3, 0]
