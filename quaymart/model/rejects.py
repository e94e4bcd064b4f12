"""Reject and audit tables for data that was excluded or removed from the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from quaymart.model.record import FIELDS


@dataclass(frozen=True)
class RejectTable:
    name: str
    schema: str


# A rejected record's key from the warehouse's key sequence, and the correction that last replaced it, if any.
REJECT_KEY = "reject_key"
CORRECTION_ID = "correction_id"

_REJECT_METADATA_SCHEMA = (
    f"reasons string, bad_fields string, {REJECT_KEY} bigint, {CORRECTION_ID} bigint"
)
_RAW_COLUMNS_SCHEMA = ", ".join(f"{field.column} string" for field in FIELDS)

# Rejected batch rows. Raw values are stored as strings so that one schema fits every input format.
QUARANTINE = RejectTable(
    "quarantine",
    f"file_id string, file_name string, row_no bigint, {_REJECT_METADATA_SCHEMA}, {_RAW_COLUMNS_SCHEMA}",
)
REJECTED_FILES = RejectTable(
    "refused_files", "file_id string, file_name string, reason string"
)
MALFORMED_LINES = RejectTable("malformed_lines", "file_id string, line string")
DEAD_LETTERS = RejectTable(
    "dead_letters",
    f"msg_offset bigint, received_at timestamp_ntz, payload string, {_REJECT_METADATA_SCHEMA}",
)

# Streamed calls that were rejected for a call id conflict.
REJECTED_CALLS = RejectTable("lost_calls", "call_key bigint")

# Rejected records replaced by a correction, each with the key of the resulting fact or rejected record.
REPLACED_REJECTS = RejectTable(
    "replaced_rejects", f"{REJECT_KEY} bigint, successor bigint"
)

# Dimension members that were merged into another member.
MERGED_MEMBERS = RejectTable(
    "merged_members",
    "dimension string, member_key bigint, natural_key string, main_key bigint, main_natural_key string",
)

REJECT_TABLES = (
    QUARANTINE,
    REJECTED_FILES,
    MALFORMED_LINES,
    DEAD_LETTERS,
    REJECTED_CALLS,
    REPLACED_REJECTS,
    MERGED_MEMBERS,
)
