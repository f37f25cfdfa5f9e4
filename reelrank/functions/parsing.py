"""Column expressions that validate and type the fields of delimited text.

Every rule here is a plain Spark SQL expression, so parsing stays inside
whole-stage codegen and runs the same way in batch and streaming plans.
Invalid input yields NULL instead of raising, which lets callers either fail
fast or route the row to a rejects table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain integer: optional minus sign and digits, nothing else.  "$" would also accept a newline at the end.
PLAIN_INT = r"^-?[0-9]+\z"
# A decimal number with optional sign, fraction and exponent (no NaN/Infinity).
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Calendar date written as YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
# Largest epoch-millisecond magnitude whose microsecond value still fits 64 bits.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def strip_ws(col: Column) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds at both ends."""
    return F.btrim(col, F.lit(" \t\r\n"))


def int32(text: Column) -> Column:
    """The text as an int when it is a plain integer within 32 bits, else NULL."""
    as_long = text.try_cast("bigint")
    ok = text.rlike(PLAIN_INT) & as_long.between(INT32_MIN, INT32_MAX)
    return F.when(ok, as_long.cast("int"))


def finite_double(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else NULL."""
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def epoch_millis(text: Column) -> Column:
    """The text as epoch milliseconds (bigint) when it is a plain integer in range."""
    as_long = text.try_cast("bigint")
    ok = text.rlike(PLAIN_INT) & as_long.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(ok, as_long)


def iso_date(text: Column) -> Column:
    """The text as a date when it reads YYYY-MM-DD and names a real day, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def field(parts: Column, index: int) -> Column:
    """The index-th (0-based) element of a split array, NULL when absent."""
    return F.try_element_at(parts, F.lit(index + 1))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or NULL when every check passes."""
    expr = None
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def parse_once(df: DataFrame, keep: list[str], parts: Column, fields: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Select ``keep`` plus the fields of the split text ``parts``, split and parsed once per row.

    The split text is a column of its own, so Spark does not repeat the split
    inside every condition on a field.  The fields are built as one struct and
    expanded with ``inline``: a later filter on a field then stays above the
    generator instead of being pushed into the scan with the whole parse
    expression copied into it.
    """
    split = df.select(*keep, parts.alias("_parts"))
    parsed = F.struct(*[c.alias(k) for k, c in fields(F.col("_parts")).items()])
    return split.select(*keep, F.inline(F.array(parsed)))
