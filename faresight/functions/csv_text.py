"""CSV field splitting and strict text typing as JVM-side column expressions.

A CSV line is split into fields with one regular expression: fields are separated by commas,
a field may be ``"``-quoted, and inside quotes a doubled quote stands for one quote and commas
do not separate. Possessive quantifiers keep the match linear, so long quoted fields (tens of
kB) are fine. A comma is put in front of the line so that every field match is non-empty,
which keeps empty leading fields. Lines without a quote take a plain ``split``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its separating comma: a quoted field ending at a comma or the end of
# the line, else any run of non-comma characters.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
# A whole, correctly quoted field.
_QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"$'

# Strict spellings of typed values. ``\z`` is the very end: ``$`` would allow a line break there.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
PLAIN_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def csv_raw_fields(line: Column) -> Column:
    """The fields of one CSV line as written, quotes still in place."""
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), F.lit(1))
    )


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field; a doubled quote becomes one."""
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"') & field.rlike(_QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line with quotes removed."""
    return F.transform(csv_raw_fields(line), unquote)


def parse_bigint(text: Column) -> Column:
    """64-bit integer from text such as ``-12``, ``1.0`` or ``7.``; NULL when it is not one."""
    return F.when(
        text.rlike(INTEGER_TEXT), F.regexp_replace(text, r"\.0*$", "").try_cast("bigint")
    )


def parse_double(text: Column) -> Column:
    """Double from a decimal number (optionally with exponent); NULL when it is not one."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Zone-less timestamp from ``YYYY-MM-DD HH:MM:SS[.fraction]``; NULL when invalid."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, type_name: str) -> Column:
    """Strictly convert text to ``type_name`` (bigint, double, timestamp_ntz or string)."""
    if type_name == "bigint":
        return parse_bigint(text)
    if type_name == "double":
        return parse_double(text)
    if type_name == "timestamp_ntz":
        return parse_timestamp(text)
    return text


def fits_plain_bigint(text: Column) -> Column:
    """True when text is an optional sign and digits that fit in 64 bits (inference rule)."""
    return text.rlike(PLAIN_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def fits_decimal(text: Column) -> Column:
    """True when text is a decimal number (inference rule)."""
    return text.rlike(DECIMAL_TEXT) & text.try_cast("double").isNotNull()
