"""Column expressions: every function takes and returns a ``Column``.

They are built from Spark's native functions only, so they run inside
whole-stage code generation with no Python on the executors.
"""

from ledgerwise.functions.cleaning import (
    amount_out_of_range,
    cell_is_empty,
    coerce_amount,
    is_null_like_text,
    normalize_status,
    serialize_term,
    strip_upper,
    strip_ws,
)
from ledgerwise.functions.formats import (
    escape_markup,
    format_brl,
    format_percent,
    format_term,
    percent_paid,
    status_label,
    term_date,
    term_note,
)

__all__ = [
    "amount_out_of_range", "cell_is_empty", "coerce_amount", "is_null_like_text",
    "normalize_status", "serialize_term", "strip_upper", "strip_ws",
    "escape_markup", "format_brl", "format_percent", "format_term", "percent_paid",
    "status_label", "term_date", "term_note",
]
