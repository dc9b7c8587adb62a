"""Validate and parse lead CSV export lines against the declared lead schema.

Spark's CSV reader repairs stray quotes, parses numbers and timestamps leniently, and drops some
control characters, which would silently load incorrect data. Instead, each line is matched against
the exact export format, and only valid lines are split into fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType, StructField

from leadyield.sources.schemas import BOOLEAN, INTEGER, LEADS, TIMESTAMP, TEXT

ACCEPTED = "accepted"
SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
OUTCOMES = (SKIPPED, BAD_SHAPE, BAD_VALUE, ACCEPTED)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_ANY_FIELD = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_FIELD_CAPTURE_PATTERN = f'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?,'

# Match only valid Gregorian calendar dates, including leap days.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_DATE_PATTERN = rf"(?:(?!0000)\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29)"

# The required string format for each data type.
_VALUE_PATTERNS = {
    INTEGER: r"-?\d{1,18}",
    TIMESTAMP: rf"{_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    BOOLEAN: r"(?i:true|false)",
}


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each line's validation result.

    Empty lines and headers are skipped. A line is rejected as ``bad_shape`` if it is malformed or
    has the wrong number of fields, and as ``bad_value`` if a field is invalid for its type.
    """
    line = col("line_text")
    outcome = (
        when((line == "") | line.startswith("lead_id,"), SKIPPED)
        .when(line.rlike(_line_pattern(field.dataType for field in LEADS)), ACCEPTED)
        .when(line.rlike(_line_pattern(TEXT for _ in LEADS)), BAD_VALUE)
        .otherwise(BAD_SHAPE)
    )
    return lines_df.withColumn("outcome", outcome)


def is_rejected() -> Column:
    """Return a predicate matching lines that failed validation."""
    return col("outcome").isin(BAD_SHAPE, BAD_VALUE)


def parse_accepted_leads(validated_df: DataFrame) -> DataFrame:
    """Parse accepted lines into raw leads with line ID and file name. Empty fields become null."""
    tokens = regexp_extract_all(
        concat("line_text", lit(",")), lit(_FIELD_CAPTURE_PATTERN)
    )
    columns = (
        _parse_field(col("texts")[index], field) for index, field in enumerate(LEADS)
    )
    accepted_df = validated_df.where(col("outcome") == ACCEPTED)
    return accepted_df.withColumn("texts", tokens).select(
        "line_id", "file_name", *columns
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and the rejection ``reason``."""
    reason = col("outcome").alias("reason")
    return validated_df.where(is_rejected()).select(
        "line_id", "file_name", "line_text", reason
    )


def _parse_field(token: Column, field: StructField) -> Column:
    unescaped = replace(token, lit('""'), lit('"')) if field.dataType == TEXT else token
    return when(token != "", unescaped.cast(field.dataType)).alias(field.name)


def _line_pattern(data_types: Iterable[DataType]) -> str:
    """Build a regex matching a full line whose fields have the given types."""
    return rf"\A{','.join(map(_field_pattern, data_types))}\z"


def _field_pattern(data_type: DataType) -> str:
    if data_type == TEXT:
        return _ANY_FIELD
    value_pattern = _VALUE_PATTERNS[data_type]
    return f'(?:{value_pattern}|"(?:{value_pattern})?")?+'
