"""Column helpers shared by the operators: literals, case folding, value tests, dates."""

from dormancy.functions.columns import (
    cutoff,
    deadline,
    date_lit,
    fold,
    folded_eq,
    folded_in,
    has_value,
    is_blank,
    is_filled,
    ledger_date_text,
    parse_ledger_date,
    ts_lit,
)

__all__ = [
    "cutoff",
    "deadline",
    "date_lit",
    "fold",
    "folded_eq",
    "folded_in",
    "has_value",
    "is_blank",
    "is_filled",
    "ledger_date_text",
    "parse_ledger_date",
    "ts_lit",
]
