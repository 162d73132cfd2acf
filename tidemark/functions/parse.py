"""Strict parsing of raw text: typed values from loader output and CSV lines.

Invalid text becomes NULL instead of failing the job (ANSI mode raises on a
bad ``cast``), and nothing is trimmed: " 42" is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain integer and decimal forms accepted in CSV fields. Patterns end at \z, the
# very end: $ would also match before a line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Loose ISO date as loaders write birth dates: 4-digit year, 1-2 digit month/day.
LOOSE_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# One CSV field after its separating comma: a wholly double-quoted field
# (which may hold commas and doubled quotes) when it ends at a comma or the
# end of the line, else the text up to the next comma. The line gets a
# leading comma, so every match consumes at least its separator and an empty
# field never yields a zero-length match (after which the scan would skip
# the next comma). Possessive repeats (*+) keep a field of any length from
# overflowing the stack.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def strict_bigint(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_double(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_date(c: Column) -> Column:
    """A real calendar day written YYYY-MM-DD, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def loose_iso_date(c: Column) -> Column:
    """A real day written YYYY-M-D (month and day 1 or 2 digits), else NULL.

    '15/05/1980', '' and '1980-02-31' give NULL.
    """
    return F.when(c.rlike(LOOSE_ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into raw fields (quotes still on quoted fields)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def unquote_field(f: Column) -> Column:
    """Drop the enclosing quotes of a wholly quoted field and read "" as "."""
    quoted = f.rlike(r'^"[^"]*+(?:""[^"]*+)*+"\z')
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(f)
