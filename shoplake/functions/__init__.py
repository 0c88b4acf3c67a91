"""Column functions: strict parsing of the text the shop's systems deliver."""

from shoplake.functions.parsing import (
    json_records,
    json_record_texts,
    month_text,
    parse_day,
    parse_int_code,
    parse_long_text,
    run_date_label,
    strip_blanks,
)

__all__ = [
    "json_records",
    "json_record_texts",
    "month_text",
    "parse_day",
    "parse_int_code",
    "parse_long_text",
    "run_date_label",
    "strip_blanks",
]
