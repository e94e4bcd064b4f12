"""Data exchange jobs: import records from flat files and publish records as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.concurrency import run_concurrently
from quaymart.model.record import FIELDS, MESSAGE_FIELDS, get_fields
from quaymart.model.rejects import MALFORMED_LINES, REJECTED_FILES
from quaymart.operators.cleaning import validate, clean
from quaymart.operators.rows import union_all
from quaymart.operators.sizes import repartition_if_needed
from quaymart.sources.flat_files import read_json_lines, read_sheet_csv
from quaymart.sources.json_records import encode_record
from quaymart.sources.messages import (
    MESSAGES,
    OFFSET,
    FolderTopic,
    Topic,
    decode_messages,
)
from quaymart.sources.sheet import ROW_NO, read_raw_sheet
from quaymart.storage.scratch import Scratch, get_output_folder
from quaymart.storage.tables import replace_table


def import_flat_files(
    spark: SparkSession, csv_path: str, json_path: str, output: str | None = None
) -> DataFrame:
    """Return cleaned records from sheet exports, tagged with ``file_format``. Write malformed lines and rejected files to ``output``."""
    scratch = Scratch.lasting(spark)
    folder = get_output_folder(spark, "flat_files", output)
    (*csv_dfs, rejected_files_df), json_dfs = run_concurrently(
        spark,
        [
            lambda: read_sheet_csv(spark, csv_path, scratch),
            lambda: read_json_lines(spark, json_path, scratch),
        ],
    )
    records_df, malformed_df = (
        union_all(
            df.withColumn("file_format", F.lit(file_format))
            for file_format, df in zip(("csv", "json"), dfs)
        )
        for dfs in zip(csv_dfs, json_dfs)
    )
    replace_table(folder.table(MALFORMED_LINES.name), malformed_df)
    replace_table(folder.table(REJECTED_FILES.name), rejected_files_df)
    return clean(records_df, FIELDS)


def replay_sheet(sheet_df: DataFrame, topic: Topic) -> None:
    """Publish every sheet row to ``topic`` in the message format that the streaming load expects."""
    records_df = validate(repartition_if_needed(sheet_df, ROW_NO), MESSAGE_FIELDS)
    sent_at = F.localtimestamp().alias("received_at")
    topic.send(
        records_df.select(
            F.col(ROW_NO).alias(OFFSET), sent_at, encode_record().alias("payload")
        )
    )


def publish_operation_events(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the sheet to a file-backed topic and return each message with selected decoded fields."""
    topic = FolderTopic(get_output_folder(spark, "replay", output).table(MESSAGES).path)
    replay_sheet(read_raw_sheet(spark, location), topic)
    fields = get_fields(
        "call_key",
        "arrived_at",
        "vessel_name",
        "is_specific_call",
        "containers_handled",
        "delay_weight",
    )
    decoded_df = decode_messages(topic.read(spark), fields).withColumn(
        "arvl_dt_text", F.col("arvl_dt")
    )
    return clean(decoded_df, fields).selectExpr(
        f"{OFFSET} AS {ROW_NO}",
        "payload",
        "size(json_object_keys(payload)) AS key_count",
        "call_key",
        "arvl_dt_text",
        "vessel_name AS vesselname",
        "is_specific_call AS isspecificcall",
        "containers_handled",
        "delay_weight",
    )
