"""Parsers for numbers, money and lists held as text.

All return NULL for text that does not parse instead of failing the job,
unless the name says ``strict``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII decimal digits (\z: the very end of the text).
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Money text: optional '$', digits with optional thousands commas, optional
# point with up to two decimals.
MONEY_PATTERN = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{0,2})?\z"
# An optional sign and ASCII decimal digits with at most one point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The same, also with an exponent, as numbers are written to text files.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading or trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def parse_long(c: str | Column) -> Column:
    """Text to BIGINT: surrounding spaces ignored, optional sign, digits only.

    Anything else, and values outside the 64-bit range, give NULL.
    """
    t = strip_space(c)
    return F.when(t.rlike(SIGNED_INTEGER_PATTERN), t.try_cast("bigint"))


def parse_long_strict(c: str | Column, what: str = "value") -> Column:
    """Text to BIGINT like ``parse_long`` but failing the job on bad text."""
    t = strip_space(c)
    return F.when(t.rlike(SIGNED_INTEGER_PATTERN), t.try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer {what}: "), F.coalesce(_col(c), F.lit("NULL"))))
    ).cast("bigint")


def parse_double(c: str | Column) -> Column:
    """Text to DOUBLE: surrounding spaces ignored, plain decimal notation only; other text gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Dollar text such as ``$1,204.55`` to DECIMAL; other text gives NULL."""
    t = strip_space(c)
    digits = F.regexp_replace(t, r"[$,]", "")
    return F.when(t.rlike(MONEY_PATTERN), digits.try_cast(f"decimal({precision},{scale})")).otherwise(
        F.lit(None).cast(f"decimal({precision},{scale})")
    )


def parse_id_list(c: str | Column) -> Column:
    """Comma-separated integer ids to ARRAY<BIGINT> in input order.

    Pieces are trimmed; empty pieces (an empty list, a trailing comma) are
    dropped, so an empty list gives an empty array.  A piece that is not an
    integer fails the job rather than being dropped silently.
    """
    pieces = F.transform(F.split(_col(c), ",", -1), lambda p: strip_space(p))
    kept = F.filter(pieces, lambda p: p != "")
    return F.transform(kept, lambda p: parse_long_strict(p, "id"))


def split_fields(c: str | Column, n: int, sep: str = ",") -> list[Column]:
    """The first ``n`` fields of delimited text, kept exactly; missing ones NULL."""
    parts = F.split(_col(c), sep if sep not in ".$|()[{^?*+\\" else "\\" + sep, -1)
    return [F.get(parts, i) for i in range(n)]
