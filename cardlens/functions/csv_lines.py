"""Strict validation and parsing of raw CSV lines.

Spark's CSV reader repairs stray quotes, pads short lines and reads '1,204.50' as a number. Silent coercion is
unsafe for financial data, so each line is validated against a regex (RFC 4180) before it reaches ``from_csv``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, lit, replace, when
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from cardlens.schema import STAGING_SCHEMA

FIELDS = [StructField("row_index", StringType()), *STAGING_SCHEMA.fields]

_CORRUPT_RECORD_COLUMN = "untyped_line"
_RECORD_SCHEMA = StructType(
    [*FIELDS, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
)

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, the parser would drop NUL characters.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# from_csv treats this character as a line terminator, so it is replaced with a line feed during parsing.
_LINE_END = chr(0xFFFF)
_BYTE_ORDER_MARK = chr(0xFEFF)

# Atomic groups never backtrack, which keeps matching linear in the length of the line.
_FIELD_PATTERN = '(?>(?:"(?>[^"]*)")++|[^",]*)'


def _typed_field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _FIELD_PATTERN
    fraction = r"(?:\.[0-9]+)?" if isinstance(data_type, DecimalType) else ""
    number = f"[+-]?[0-9]+{fraction}"
    return f'(?>{number}|"(?>{number})?"|)'


_WELL_FORMED_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_COUNT_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}"
_TYPED_RECORD_PATTERN = ",".join(
    _typed_field_pattern(field.dataType) for field in FIELDS
)


def _matches(line: Column, pattern: str) -> Column:
    return ~has_line_break(line) & line.rlike(rf"\A{pattern}\z")


def has_line_break(text: Column) -> Column:
    """Check whether ``text`` contains a line feed or carriage return."""
    return text.contains("\n") | text.contains("\r")


def is_valid_header(line: Column) -> Column:
    """Check whether a header is well formed and has the expected field count. Column names are ignored."""
    return _matches(line, f"{_BYTE_ORDER_MARK}?{_FIELD_COUNT_PATTERN}")


def parse_line(line: Column) -> Column:
    """Parse a line into a typed struct for ``is_loadable`` and ``staging_columns``."""
    escaped = replace(line, lit(_LINE_END), lit("\n"))
    return from_csv(
        when(_matches(line, _TYPED_RECORD_PATTERN), escaped),
        _RECORD_SCHEMA.simpleString(),
        _CSV_OPTIONS,
    )


def is_loadable(record: Column) -> Column:
    """Check whether the line was well formed, with the expected field count and only plain, in-range numbers."""
    return record.isNotNull() & record[_CORRUPT_RECORD_COLUMN].isNull()


def rejection_reason(line: Column) -> Column:
    """Return the reason a line was rejected: 'empty_line', 'malformed', 'wrong_width' or 'bad_number'."""
    return (
        when(line == "", "empty_line")
        .when(~_matches(line, _WELL_FORMED_PATTERN), "malformed")
        .when(~_matches(line, _FIELD_COUNT_PATTERN), "wrong_width")
        .otherwise("bad_number")
    )


def staging_columns(record: Column) -> list[Column]:
    """Extract the staging columns from a loadable record, dropping the row index."""

    def extract_field(field: StructField) -> Column:
        value = record[field.name]
        if isinstance(field.dataType, StringType):
            value = replace(value, lit("\n"), lit(_LINE_END))
        return value.alias(field.name)

    return [extract_field(field) for field in STAGING_SCHEMA.fields]
