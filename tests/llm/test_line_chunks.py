"""Tests for line deduplication, checked against a brute-force search. The texts built here are synthetic."""

import random
from bisect import bisect_left
from itertools import product

import pytest

from quaymart.llm import line_chunks
from quaymart.llm.line_chunks import (
    ChunkingConfig,
    drop_repeated_chunks,
    remove_repeated_chunks,
)
from quaymart.llm.queries import deduplicated_lines, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_workers,
    table,
    split_on_whitespace,
)


def brute_force_deduplicate(documents, chunking):
    """Deduplicate by searching all earlier text for the longest run from each line, without chunks or anchors."""
    preceding_text, seen_lines = "\n", set()
    for doc_id, text in documents:
        lines, removed, end = (text or "").split("\n"), set(), 0
        nonblank = [i for i, line in enumerate(lines) if split_on_whitespace(line)] + [
            len(lines)
        ]
        for start, line in enumerate(lines):
            end = max(end, start)
            while (
                end < len(lines)
                and lines[end] in seen_lines
                and "\n".join(["", *lines[start : end + 1], ""]) in preceding_text
            ):
                end += 1
            lo = bisect_left(nonblank, start)
            hi = bisect_left(nonblank, end)
            run = "\n".join(lines[nonblank[lo] : nonblank[hi - 1] + 1])
            if hi - lo > 1 and len(run.encode()) >= chunking.min_bytes:
                removed.update(range(nonblank[lo], nonblank[hi]))
            preceding_text += f"{line}\n"
            seen_lines.add(line)
        preceding_text += f"<end of document {doc_id}>\n"
        run_count = sum(i - 1 not in removed for i in removed)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), run_count, len(removed)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(14)
    passage = generate_text(rng, 30, words=4)
    texts = [
        *(
            f"{generate_text(rng, offset, 4)}\n{passage}\n{generate_text(rng, 3, 4)}"
            for offset in range(1, 40)
        ),
        *(
            "\n".join(rng.choices(["", " ", "}", "a longer line\r", "é" * 9], k=20))
            for _ in range(100)
        ),
        *[passage.replace("\n", "\n\n") + "\n"] * 2,
        *EDGE_CASE_TEXTS * 2,
        "\n".join([passage] * 200),
    ]
    return list(enumerate(texts))


def test_sample_matches_brute_force_deduplication(spark, sample):
    actual_df = deduplicated_lines(spark, sample)
    input_rows = collect_sorted_rows(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(actual_df) == list(
        brute_force_deduplicate(input_rows, ChunkingConfig())
    )
    assert not uses_python_workers(actual_df)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, reach=2, min_bytes=0)]
)
def test_detects_duplicate_passage_at_any_offset(
    spark, as_if_large, monkeypatch, documents, chunking
):
    monkeypatch.setattr(line_chunks, "MAX_BROADCAST_BYTES", -1)
    actual = collect_sorted_rows(
        remove_repeated_chunks(table(spark, documents), chunking)
    )
    assert actual == list(brute_force_deduplicate(documents, chunking))
    assert actual[0][1] == documents[0][1] and min(row[3] for row in actual[1:39]) == 30


def test_fully_removes_short_duplicate_passages_at_any_position(spark):
    rng = random.Random(16)
    passages = [generate_text(rng, length) for length in range(2, 9)]
    texts = list(passages)
    expected = [(passage, 0, 0) for passage in passages]
    for passage, n_before, n_after in product(passages, range(4), range(4)):
        prefix = generate_text(rng, n_before).splitlines()
        suffix = generate_text(rng, n_after).splitlines()
        texts.append("\n".join([*prefix, passage, *suffix]))
        expected.append(("\n".join(prefix + suffix), 1, len(passage.splitlines())))
    actual = collect_sorted_rows(remove_repeated_chunks(table(spark, enumerate(texts))))
    assert [row[1:] for row in actual] == expected
    assert actual == list(brute_force_deduplicate(enumerate(texts), ChunkingConfig()))


def test_min_bytes_applies_per_run_and_runs_do_not_match_themselves(spark):
    letters = "\n".join("abcdefghijk")
    code = "a line of over twenty bytes\n}\n}"
    line = "the same long line"
    cases = [
        (letters, letters),
        (f"x\n{letters}\ny", "x\ny"),
        (letters[:-2], letters[:-2]),
        (code, code),
        (f"{code}\nend", "end"),
        ("other\n}\n}", "other\n}\n}"),
        ("\n".join([line] * 5), f"{line}\n{line}"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_chunks(table(spark, enumerate(text for text, _ in cases)))
    )
    assert [row[1] for row in actual] == [expected for _, expected in cases]


def test_compares_bytes_when_all_hashes_collide(spark, documents, monkeypatch):
    monkeypatch.setattr(line_chunks, "look_up", lambda chunks, *_: chunks)
    assert collect_sorted_rows(remove_repeated_chunks(table(spark, documents))) == list(
        brute_force_deduplicate(documents, ChunkingConfig())
    )


def test_drops_emptied_documents_and_keeps_edge_case_rows(spark):
    text = "the first of two lines\nand the second"
    other_text = "another text\nunder the same id"
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (3, ""),
        (4, None),
        (None, text),
    ]
    name_collision_df = table(spark, rows).selectExpr(
        "*", "7 AS version", "8 AS chunks_removed"
    )
    assert collect_sorted_rows(drop_repeated_chunks(name_collision_df)) == [
        (*row, 7, 8) for row in rows if row != (2, text)
    ]
    assert remove_repeated_chunks(table(spark, [])).isEmpty()
