"""Strict conversions of delivered text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and all of them give NULL instead of failing on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written YYYY-M-D (one- or two-digit month and day), alone or
# followed by a blank or 'T' and anything else (a time of day).
DAY_TEXT = r"(?s)^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\z"

# The year and month at the beginning of such a date.
MONTH_TEXT = r"^\s*(\d{4}-\d{1,2})-\d"

# An optional sign and decimal digits, nothing else.
SIGNED_DIGITS = r"^[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_day(c: Column | str) -> Column:
    """Date from text such as '2021-08-10', '2021-8-1' or '2021-08-10 10:00:00'.

    The text is trimmed first. Anything else, an impossible calendar date such
    as '2021-02-30', or NULL gives NULL. The time of day is dropped.
    """
    # regexp_extract gives '' when the text does not match, and '' parses to NULL.
    ymd = F.regexp_extract(strip_blanks(c), DAY_TEXT, 1)
    return F.try_to_date(ymd, "yyyy-M-d")


def month_text(c: Column | str) -> Column:
    """Year and month as written, such as '2021-8', of every text that ``parse_day`` finds a date in.

    Impossible days such as '2021-02-30' have a month, too. Text of any other form gives ''.
    """
    return F.regexp_extract(_col(c), MONTH_TEXT, 1)


def parse_int_code(c: Column | str) -> Column:
    """INT from a code held as text: trimmed, an optional sign and digits in INT range.

    ' 12' gives 12; '', 'n/a', '12.0', 'x12' and '3000000000' give NULL.
    """
    text = strip_blanks(c)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def parse_long_text(c: Column | str) -> Column:
    """BIGINT from untrimmed text of an optional sign and digits within 64 bits."""
    text = _col(c)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def json_records(body: Column | str) -> Column:
    """The records of a JSON array body as structs of (date, product_id) text.

    A JSON number comes back as its literal text, so a product id written as
    ``12`` or ``"12"`` both read as '12'; missing keys give NULL and other keys
    are ignored. A body that is not a JSON array gives NULL.
    """
    return F.from_json(_col(body), "array<struct<date:string,product_id:string>>")


def json_record_texts(body: Column | str) -> Column:
    """The elements of a JSON array body, each as its own compact JSON text.

    Every key of a record is kept, so landing these texts loses nothing.
    """
    return F.from_json(_col(body), "array<string>")


def run_date_label(c: Column | str) -> Column:
    """A run's timestamp or date as the ``YYYY-MM-DD`` label used in paths and requests."""
    return F.date_format(_col(c), "yyyy-MM-dd")
