"""Convert legacy ARC files to WARC, deduplicating payloads with revisit records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.archives.arc import VERSION_BLOCK_PREFIX, read_arc
from quaymart.llm.archives.warc import labelled_digest, write_warc
from quaymart.operators.joins import look_up
from quaymart.storage.scratch import Scratch, materialize

# Standard WARC profile for a revisit record whose payload matches that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Append the ARC files under ``source`` to the WARC archive ``target`` and return the corrupt segments.

    The result has the file, offset, url and fault of each segment that ``read_arc`` flagged as corrupt.
    These are skipped, and all other records are converted with ``to_warc_records``. Among responses
    with identical payloads of at least ``min_revisit_bytes``, the first by ``precedence`` (an
    expression over the converted records, defaulting to their date) remains a response. The others
    become revisit records that refer to it and keep only their HTTP headers. Ties are broken by the
    lowest record id, so exact duplicate captures are deduplicated too.

    The files are parsed twice so that duplicate detection shuffles digests rather than payloads.
    An empty source adds no records.
    """
    records = to_warc_records(read_arc(spark, source))
    is_dedup_candidate = (F.col("record_type") == "response") & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    rank = F.col("date") if precedence is None else precedence
    capture = F.when(
        is_dedup_candidate,
        F.struct(rank.alias("rank"), "record_id", "target_uri", "date"),
    ).alias("capture")
    fault_details = F.when(
        F.col("fault").isNotNull(), F.struct("file", "offset", "url", "fault")
    ).alias("damage")
    with Scratch(spark) as scratch:
        digest_index = scratch.save(
            records.select("payload_digest", capture, fault_details)
        )
        originals = scratch.save(
            digest_index.filter("capture IS NOT NULL")
            .groupBy("payload_digest")
            .agg(F.min("capture").alias("original"), F.count("*").alias("captures"))
            .filter("captures > 1")
            .drop("captures")
        )
        joined = look_up(
            records.filter("fault IS NULL"),
            {"payload_digest": originals},
            source=digest_index,
        )
        write_warc(_with_revisits(joined, is_dedup_candidate), target)
        return materialize(digest_index.filter("damage IS NOT NULL").select("damage.*"))


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Add the fields required by WARC to ARC records.

    - The record id is a name-based UUID of the file and offset, so ids are stable across runs.
    - HTTP and DNS responses map to ``response``, a file's version block maps to ``metadata``, and
      everything else maps to ``resource``.
    - Invalid dates become ``UNKNOWN_DATE``, and placeholder values become null.
    """
    is_http = F.octet_length("head") > 0
    record_type = (
        F.when(F.col("url").startswith(VERSION_BLOCK_PREFIX), "metadata")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    declared_type = F.when(F.col("content_type").contains("/"), F.col("content_type"))
    return arc_records.withColumns(
        {
            "record_type": record_type,
            "record_id": _uuid5_from_url(F.concat_ws("#", "file", "offset")),
            "date": _to_iso_date(F.rpad("archive_date", 14, "0")),
            "target_uri": F.replace("url", F.lit(" "), F.lit("%20")),
            "ip_address": F.when(
                ~F.col("ip_address").isin("-", "0", "0.0.0.0"), F.col("ip_address")
            ),
            "content_type": F.when(
                is_http, "application/http;msgtype=response"
            ).otherwise(declared_type),
            "payload_digest": labelled_digest("payload"),
            **{
                name: F.nullif(name, F.lit("-"))
                for name in ("result_code", "checksum", "location")
            },
        }
    )


def _with_revisits(records: DataFrame, is_dedup_candidate: Column) -> DataFrame:
    is_duplicate = is_dedup_candidate & (
        F.col("original.record_id") != F.col("record_id")
    )
    return records.withColumns(
        {
            "record_type": F.when(is_duplicate, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_duplicate, REVISIT_PROFILE),
            "refers_to": F.when(is_duplicate, F.col("original.record_id")),
            "refers_to_uri": F.when(is_duplicate, F.col("original.target_uri")),
            "refers_to_date": F.when(is_duplicate, F.col("original.date")),
            "payload": F.when(is_duplicate, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def _uuid5_from_url(url: Column) -> Column:
    """Build a version 5 UUID (RFC 9562) from a SHA-1 digest by setting its version and variant digits."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), url.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    groups = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("5"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _to_iso_date(arc_date: Column) -> Column:
    """Convert an ARC date to ISO 8601. Both formats use UTC, so the session time zone has no effect."""
    date = F.concat_ws(
        "-", arc_date.substr(1, 4), arc_date.substr(5, 2), arc_date.substr(7, 2)
    )
    timestamp = F.concat(
        date,
        F.lit("T"),
        F.concat_ws(":", *(arc_date.substr(pos, 2) for pos in (9, 11, 13))),
    )
    return F.when(timestamp.try_cast("timestamp_ntz").isNull(), UNKNOWN_DATE).otherwise(
        F.concat(timestamp, F.lit("Z"))
    )
