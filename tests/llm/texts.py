"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    "ÉCOLE école",
    "a\u00a0b \u2003 c\x1cd",
    "😀 😀 😀 😀",
    "\0 \0\0",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(partitions)


def to_binary_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_lines: int, words: int = 30) -> str:
    return "\n".join(
        " ".join(generate_words(rng, rng.randint(words // 2, 2 * words)))
        for _ in range(num_lines)
    )


def ascii_lowercase(text):
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
