"""DuckDB SQL that validates archived CSV lines and parses them into the staging schema."""

from pyspark.sql.types import DecimalType, StringType, StructField

from cardlens.schema import STAGING_SCHEMA

_FIELD_PATTERN = r'(?:"(?:[^"\r\n]|"")*"|[^",\r\n]*)'

HAS_23_FIELDS = (
    f"regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{22}}')"
)
IS_VALID_HEADER = rf"regexp_full_match(line_text, '\x{{FEFF}}?{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{22}}')"


def _cast_field_sql(index: int, field: StructField) -> str:
    return f"TRY_CAST(fields[{index}] AS {field.dataType.simpleString()})"


def _is_valid_field_sql(index: int, field: StructField) -> str:
    number_pattern = (
        r"[+-]?\d+(\.\d+)?" if isinstance(field.dataType, DecimalType) else r"[+-]?\d+"
    )
    return f"(fields[{index}] IS NULL OR fields[{index}] SIMILAR TO '{number_pattern}' AND {_cast_field_sql(index, field)} IS NOT NULL)"


_INDEXED_FIELDS = list(enumerate(STAGING_SCHEMA, start=2))

LOADED_LINES = f"""
SELECT file_id, line_no, delivered_at,
    {", ".join(f"{_cast_field_sql(index, field)} AS {field.name}" for index, field in _INDEXED_FIELDS)}
FROM (
    SELECT file_id, line_no, delivered_at, [
        nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
    ] AS fields
    FROM export_lines
    WHERE line_no > 1 AND {HAS_23_FIELDS}
        AND file_id IN (SELECT file_id FROM export_lines WHERE line_no = 1 AND {IS_VALID_HEADER})
)
WHERE {" AND ".join(_is_valid_field_sql(index, field) for index, field in _INDEXED_FIELDS if not isinstance(field.dataType, StringType))}"""
