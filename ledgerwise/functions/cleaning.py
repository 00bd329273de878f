"""Cleaning of raw spreadsheet cells into stored values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.schema import ACTIVE, AMOUNT_LIMIT, AMOUNT_TYPE, NULL_LIKE_TEXTS

# Characters that Python's str.strip() removes by default (Unicode White_Space
# plus the information separators U+001C..U+001F), read from Python's own
# Unicode database; the last one is U+3000.
OUTER_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# A plain decimal numeral: optional sign, digits with optional fraction,
# optional exponent.  No locale separators, currency signs, hex or suffixes.
_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def strip_ws(c: Column) -> Column:
    """Remove outer Unicode whitespace (tabs, newlines, no-break spaces, U+001C..U+001F).

    A plain character-set trim, no regular expression.
    """
    return F.btrim(c, F.lit(OUTER_WHITESPACE))


def strip_upper(c: Column) -> Column:
    """Strip outer whitespace, then upper-case by full Unicode rules ('ß' -> 'SS')."""
    return F.upper(strip_ws(c))


def is_null_like_text(cell: Column, kind: Column) -> Column:
    """True for a text cell whose whole value only stands for a missing value."""
    return F.coalesce((kind == "s") & cell.isin(*NULL_LIKE_TEXTS), F.lit(False))


def cell_is_empty(cell: Column, kind: Column) -> Column:
    """True when a cell counts as empty: null, an error cell or null-like text."""
    return cell.isNull() | F.coalesce(kind == "e", F.lit(False)) | is_null_like_text(cell, kind)


def normalize_status(cell: Column, kind: Column) -> Column:
    """Settled flag to its stored spelling.

    Empty cells give null; otherwise the text is stripped and upper-cased and a
    whole-value precomposed 'NÃO' becomes 'NAO'.  Anything else passes through so
    that validation can reject it.
    """
    u = strip_upper(cell)
    return F.when(cell_is_empty(cell, kind), F.lit(None).cast("string")).otherwise(
        F.when(u == "NÃO", F.lit(ACTIVE)).otherwise(u)
    )


def _numeral_text(cell: Column, kind: Column) -> tuple[Column, Column]:
    t = strip_ws(cell)
    return t, (~cell_is_empty(cell, kind)) & t.rlike(_NUMERAL)


def coerce_amount(cell: Column, kind: Column) -> Column:
    """Amount cell to decimal(18,6), rounded half-up; empty or unreadable gives 0.

    Only plain numerals are read: '1.234,56', 'R$ 10', '-', 'NaN' and 'inf' give 0.
    """
    t, is_numeral = _numeral_text(cell, kind)
    value = F.when(is_numeral, t.try_cast(AMOUNT_TYPE))
    return F.coalesce(value, F.lit(0).cast(AMOUNT_TYPE))


def amount_out_of_range(cell: Column, kind: Column) -> Column:
    """True for an amount that reads as a number of magnitude >= 10^12 or infinity.

    Such a text has at least 13 characters, an exponent or the letter i, so nearly
    all cells are settled before they are trimmed and parsed.
    """
    may_be = F.length(cell) >= len(str(AMOUNT_LIMIT))
    for letter in "eEiI":
        may_be = may_be | F.contains(cell, F.lit(letter))
    t, is_numeral = _numeral_text(cell, kind)
    infinite = (~cell_is_empty(cell, kind)) & F.lower(t).isin(*_INFINITY)
    big = is_numeral & (F.abs(t.try_cast("double")) >= float(AMOUNT_LIMIT))
    return F.coalesce(may_be & (infinite | big), F.lit(False))


def serialize_term(cell: Column, kind: Column) -> Column:
    """End-date cell to stored term text.

    Empty cells give ''; a date cell gives its date as yyyy-MM-dd (time dropped);
    any other cell keeps its text unchanged, even text that looks like a date.
    """
    return (
        F.when(cell_is_empty(cell, kind), F.lit(""))
        .when(kind == "d", F.substring_index(cell, " ", 1))
        .otherwise(cell)
    )
