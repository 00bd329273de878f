"""Display formats of the reports: money, percent, terms, labels, markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.schema import SETTLED

# A term that is a whole year-month-day date: 4-digit year (not 0000), 1- or
# 2-digit month and day.  Validity of the day is checked by the date parser.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Status labels in the three report styles: (settled, active).
STATUS_LABELS = {
    "upper": ("QUITADA", "ATIVA"),
    "title": ("Quitada", "Ativa"),
    "symbol": ("✓ Quitada", "● Ativa"),
}


def term_date(term: Column) -> Column:
    """The term as a date when its whole text is a valid year-month-day date."""
    return F.when(term.rlike(_ISO_DATE), F.try_to_date(term, "yyyy-M-d"))


def term_note(term: Column) -> Column:
    """The term text when it is not a date and not ''."""
    return F.when(term_date(term).isNull() & (term != ""), term)


def format_term(term: Column) -> Column:
    """dd/MM/yyyy for a date term, the note text otherwise, '-' when empty."""
    return F.coalesce(F.date_format(term_date(term), "dd/MM/yyyy"), term_note(term), F.lit("-"))


def percent_paid(debt: Column, paid: Column) -> Column:
    """Payment progress in 0..100.

    With d = debt and p = paid: if d <= 0 it is 100 when p > 0 and 0 otherwise;
    else p / d * 100 clamped to [0, 100].  Computed on doubles.
    """
    d = debt.cast("double")
    p = paid.cast("double")
    return (
        F.when(d <= 0, F.when(p > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
        .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(100.0), p / d * F.lit(100.0))))
    )


def format_brl(amount: Column) -> Column:
    """Brazilian reais text: 'R$ 1.234,56', 'R$ -40,00'; null gives 'R$ 0,00'.

    Rounding is that of the nearest binary double, exact ties to even.
    """
    x = F.coalesce(F.nanvl(amount.cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.concat(F.lit("R$ "), F.translate(F.format_number(x, 2), ",.", ".,"))


def format_percent(pct: Column, decimals: int) -> Column:
    """Percent text with a fixed number of decimals, '.' as point, no grouping."""
    return F.concat(F.regexp_replace(F.format_number(pct.cast("double"), decimals), ",", ""), F.lit("%"))


def status_label(status: Column, style: str) -> Column:
    """'SIM' is settled; every other value, including bad ones, is active."""
    settled, active = STATUS_LABELS[style]
    return F.when(status == SETTLED, F.lit(settled)).otherwise(F.lit(active))


def escape_markup(text: Column) -> Column:
    """Escape &, <, >, double and single quotes for markup (& first)."""
    out = text
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out
