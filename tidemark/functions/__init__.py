"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tidemark.functions.compare import (
    any_differs, changed_columns, differs, plain_differs, rows_equal)
from tidemark.functions.parse import (
    csv_fields, strict_bigint, strict_date, strict_double, strip_one_cr,
    unquote_field, loose_iso_date)

__all__ = [
    "any_differs", "changed_columns", "differs", "plain_differs", "rows_equal",
    "csv_fields", "strict_bigint", "strict_date", "strict_double", "strip_one_cr",
    "unquote_field", "loose_iso_date",
]
