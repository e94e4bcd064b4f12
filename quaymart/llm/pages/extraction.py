"""Extracts the main text of web pages within each partition, without a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from quaymart.llm.batches import make_arrow_udf, prevent_inlining
from quaymart.llm.frames import AliasedFrame, utf8_bytes
from quaymart.llm.pages.density import extract_main_text
from quaymart.llm.pages.dom import parse_html


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's full ``html``, without boilerplate or markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines in document order. Null, empty and textless pages yield an empty string.
    Malformed HTML is parsed on a best-effort basis, at any nesting depth. Rows are processed
    independently, including duplicates, and an existing ``text`` column is overwritten.
    """
    aliased = AliasedFrame(pages, html=prevent_inlining(utf8_bytes("html")))
    return aliased.restore(
        aliased.rows,
        text=make_arrow_udf(pages.sparkSession, _extract_text_batch, "string")("html"),
    )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            extract_main_text(parse_html(html.decode(errors="replace")))
            for html in pages.to_pylist()
        ],
        pa.string(),
    )
