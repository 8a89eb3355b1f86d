"""Strict parsing of raw text into typed values.

Every parser returns NULL for a blank (NULL or '') value and NULL for a value
that does not parse; ``cast_failed`` tells the two apart. A regex guards each
cast, so the result does not depend on how lenient Spark's own casts are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import COORD, INT, MONEY, TEXT, TS

# 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd', nothing else around it.
TS_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Optional sign and digits, surrounding spaces allowed.
INT_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Optional sign, digits, optional fraction, optional exponent, surrounding spaces allowed.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# ASCII digits and nothing else.
DIGITS_PATTERN = r"\A[0-9]+\z"

MONEY_TYPE = "decimal(18,2)"
COORD_TYPE = "decimal(10,6)"


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def is_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(DIGITS_PATTERN), F.lit(False))


def parse_ts(c: Column) -> Column:
    """UTC timestamp from 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'; impossible dates fail.

    Needs a UTC session (see ``marketlake.session.ensure_utc``).
    """
    return (F.when(c.rlike(TS_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(c.rlike(DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))


def parse_int(c: Column) -> Column:
    """32-bit int; out-of-range values fail."""
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int"))


def parse_decimal(c: Column, type_name: str) -> Column:
    """Decimal rounded half away from zero to the type's scale; overflow fails."""
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast(type_name))


def parse_money(c: Column) -> Column:
    return parse_decimal(c, MONEY_TYPE)


def parse_coord(c: Column) -> Column:
    return parse_decimal(c, COORD_TYPE)


def parse(c: Column, kind: str) -> Column:
    if kind == TS:
        return parse_ts(c)
    if kind == INT:
        return parse_int(c)
    if kind == MONEY:
        return parse_money(c)
    if kind == COORD:
        return parse_coord(c)
    if kind == TEXT:
        return c
    raise ValueError(f"unknown column kind {kind!r}")


def cast_failed(raw: Column, parsed: Column) -> Column:
    """A non-blank value that did not parse."""
    return ~is_blank(raw) & parsed.isNull()
