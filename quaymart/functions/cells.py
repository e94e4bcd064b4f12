"""Parsing rules for raw cells: missing-value detection, type conversion and reject reasons.

Sheets, workbooks and messages share these rules. They are built as SQL strings so that they work
on both columns and array elements. The expressions never raise, regardless of ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from quaymart.model.record import Domain, RejectReason, FieldKind

# Tokens for null and boolean values. Matching ignores case and surrounding spaces.
NULL_TOKENS = ("", "none", "nan", "nat")
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

_PLAIN_NUMBER_PATTERN = r"[+-]?\d++\.?+\d*+"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "double")


def _full_match_regex(pattern: str) -> str:
    """Return a SQL regex literal that matches the entire cell, ignoring surrounding spaces."""
    return rf"r'^ *+{pattern} *+\z'"


def _any_token_regex(tokens: tuple[str, ...]) -> str:
    return _full_match_regex(f"(?i:{'|'.join(tokens)})")


@dataclass(frozen=True)
class CellParser:
    """Parses cells of SQL type ``raw_type`` into ``domain`` values. Each method takes and returns a SQL expression."""

    domain: Domain
    raw_type: str

    def is_missing(self, cell: str) -> str:
        """Return a predicate that is true for null, NaN and null tokens. It never evaluates to null."""
        if self.raw_type in _NUMERIC_TYPES:
            return f"({cell} IS NULL OR isnan({cell}))"
        text = self._text(cell)
        # Check the length first: most cells are too long to be a null token and can skip the regex.
        is_short = f"octet_length(trim({text})) <= {max(map(len, NULL_TOKENS))}"
        return f"({cell} IS NULL OR {is_short} AND {text} RLIKE {_any_token_regex(NULL_TOKENS)})"

    def value(self, cell: str) -> str:
        """Return SQL for the parsed value, which is null if the cell is missing, unparseable or overflows its type."""
        match self.domain.kind:
            case FieldKind.TEXT:
                return self._text_value(cell)
            case FieldKind.FLAG:
                return self._flag_value(self._text(cell))
            case FieldKind.TIME:
                return self._time_value(self._text(cell))
            case _:
                return self._number_value(cell)

    def fault(self, cell: str) -> str:
        """Return SQL for the reject reason of a cell that parsed to null. A missing optional cell yields null."""
        missing_reason = (
            f"'{RejectReason.NULL_CALL_KEY.value}'" if self.domain.required else "NULL"
        )
        invalid_reason = f"'{RejectReason.BAD_TYPE.value}'"
        if self.domain.kind is FieldKind.TEXT:
            invalid_reason = f"'{RejectReason.VARCHAR_OVERFLOW.value}'"
        elif self.domain.kind is FieldKind.MEASURE:
            invalid_reason = f"IF({self._is_readable_number(cell)}, '{RejectReason.DECIMAL_OVERFLOW.value}', {invalid_reason})"
        return f"IF({self.is_missing(cell)}, {missing_reason}, {invalid_reason})"

    def _text(self, cell: str) -> str:
        if self.raw_type == "string":
            return cell
        if self.raw_type == "double":
            # A direct cast would format identifiers of eight or more digits in scientific notation.
            is_integral = f"abs({cell}) < 1e16 AND {cell} = rint({cell})"
            return f"IF({is_integral}, string(try_cast({cell} AS decimal(17,1))), string({cell}))"
        return f"string({cell})"

    def _is_readable_number(self, cell: str) -> str:
        if self.raw_type in _NUMERIC_TYPES:
            return f"abs(double({cell})) < double('inf')"
        return f"{self._text(cell)} RLIKE {_full_match_regex(_NUMBER_PATTERN)}"

    def _text_value(self, cell: str) -> str:
        text = self._text(cell)
        if self.domain.all_digits:
            has_float_suffix = rf"endswith({text}, '.0') AND {text} RLIKE r'^\d++\.0\z'"
            text = f"IF({has_float_suffix}, substring_index({text}, '.', 1), {text})"
        return f"IF({self.is_missing(cell)} OR length({text}) > {self.domain.max_length}, NULL, {text})"

    def _flag_value(self, text: str) -> str:
        return (
            f"CASE WHEN {text} RLIKE {_any_token_regex(FALSE_TOKENS)} THEN false "
            f"WHEN {text} RLIKE {_any_token_regex(TRUE_TOKENS)} THEN true END"
        )

    def _time_value(self, text: str) -> str:
        naive_regex = _full_match_regex(f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?")
        zoned_regex = _full_match_regex(
            f"({_DATE_PATTERN}{_TIME_PATTERN}){_TIMEZONE_PATTERN}"
        )
        return (
            f"try_cast(CASE WHEN {text} RLIKE {naive_regex} THEN {text} "
            f"WHEN {text} RLIKE {zoned_regex} THEN regexp_extract({text}, {zoned_regex}) END AS timestamp_ntz)"
        )

    def _number_value(self, cell: str) -> str:
        target_type = self.domain.sql_type
        if self.raw_type in _NUMERIC_TYPES:
            # Check for NaN first: a failed try_cast throws and catches an exception, which is too slow per row.
            return f"IF(isnan({cell}), NULL, try_cast({cell} AS {target_type}))"
        text = plain_expr = self._text(cell)
        # Guard against extreme exponents, which the decimal parser would expand to all their digits.
        magnitude = f"abs(try_cast({text} AS double))"
        bounded_expr = f"CASE WHEN {magnitude} < 1e-9 THEN '0' WHEN {magnitude} < 1e19 THEN {text} END"
        if self.domain.kind is not FieldKind.MEASURE:
            plain_expr = f"substring_index({text}, '.', 1)"
            bounded_expr = f"try_cast({bounded_expr} AS decimal(38,19))"
        return (
            f"CASE WHEN {text} RLIKE {_full_match_regex(_PLAIN_NUMBER_PATTERN)} THEN try_cast({plain_expr} AS {target_type}) "
            f"WHEN {self._is_readable_number(cell)} THEN try_cast({bounded_expr} AS {target_type}) END"
        )
