"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from quaymart.llm.decontamination import remove_contaminated_spans, find_contamination
from quaymart.llm.line_chunks import remove_repeated_chunks
from quaymart.llm.queries import RANK_FILE
from quaymart.llm.tokens.codec import decode, encode
from quaymart.llm.tokens.vocabulary import Vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(spark, corpus_dir, texts, benchmark_texts):
    rows = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    documents_df = table(spark, rows + rows[:1], SCHEMA).selectExpr(
        "*", "'mine' AS kept"
    )
    documents_df.write.parquet(str(corpus_dir / "documents.parquet"))
    table(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    benchmark_text = generate_text(rng, 1, words=60)
    long_line = generate_text(rng, 1, words=400)
    clean_texts = [*(generate_text(rng, 12) for _ in range(80)), long_line[:1200]]
    unique_suffix = generate_text(rng, 8)
    dirty_texts = [
        f"{clean_texts[1]}\n{unique_suffix}",
        generate_text(rng, 8).replace(" ", " ### "),
        clean_texts[2],
        long_line[:1220],
        f"{generate_text(rng, 4)} {benchmark_text}",
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark,
            tmp_path,
            clean_texts + dirty_texts + EDGE_CASE_TEXTS,
            [benchmark_text],
        ),
    )
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "kept",
        "token_ids",
        "n_tokens",
        "decodes_to_text",
    ]
    assert result_df.filter("NOT decodes_to_text").isEmpty()
    text = (
        decode(F.col("token_ids"), Vocabulary.read(RANK_FILE))
        .cast("string")
        .alias("text")
    )
    *unchanged_rows, (doc_id, trimmed_text, n_chars, _) = collect_sorted_rows(
        result_df.select("doc_id", text, "n_chars", "kept")
    )
    assert unchanged_rows == [
        (doc_id, text, len(text), "mine") for doc_id, text in enumerate(clean_texts)
    ]
    assert (
        doc_id == len(clean_texts)
        and trimmed_text.endswith(unique_suffix)
        and n_chars == len(trimmed_text) < len(dirty_texts[0])
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


def test_transformations_chain_without_intermediate_tables(spark):
    vocabulary = Vocabulary(tuple(bytes([byte]) for byte in range(256)))
    text = "the first of two lines\nand a secret"
    benchmark_df = table(spark, [(1, "secret")], "item_id int, text string")
    documents_df = remove_repeated_chunks(table(spark, [(1, text), (2, text)])).select(
        "text"
    )
    assert collect_sorted_rows(
        find_contamination(documents_df, benchmark_df), "n_hit"
    ) == [(0,), (1,)]
    encoded_df = encode(
        remove_contaminated_spans(documents_df, benchmark_df), vocabulary
    )
    decoded_df = encoded_df.select(
        decode(F.col("token_ids"), vocabulary).cast("string").alias("text")
    )
    assert collect_sorted_rows(decoded_df) == [("",), (text.removesuffix("secret"),)]
