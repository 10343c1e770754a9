"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid sale time: HH:MM:SS with hour 00-23 and minute and second 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Legacy billing dates are written DD.MM.YYYY or YYYY-MM-DD.
DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Card numbers written in scientific notation by a spreadsheet, like 2.1E+11.
SCIENTIFIC_PATTERN = r"^[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"
SUBTOTAL_MARKER = "Result"


def is_subtotal(calendar_month: Column, marker: str = SUBTOTAL_MARKER) -> Column:
    """True on summary rows; a null month is not a subtotal."""
    return F.coalesce(calendar_month == F.lit(marker), F.lit(False))


def is_valid_time(text: Column) -> Column:
    """True for HH:MM:SS within the clock; null stays null."""
    return text.rlike(TIME_PATTERN)


def time_is_malformed(text: Column) -> Column:
    """True for non-null text that is not a valid HH:MM:SS time."""
    return text.isNotNull() & ~text.rlike(TIME_PATTERN)


def add_time_of_day(day: Column, hhmmss: Column) -> Column:
    """Timestamp of ``day`` (midnight) plus a valid HH:MM:SS text, else null."""
    seconds = (F.substring(hhmmss, 1, 2).cast("int") * 3600
               + F.substring(hhmmss, 4, 2).cast("int") * 60
               + F.substring(hhmmss, 7, 2).cast("int"))
    return F.when(
        day.isNotNull() & is_valid_time(hhmmss),
        day + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))


def parse_legacy_date(text: Column) -> Column:
    """A DD.MM.YYYY or YYYY-MM-DD calendar date as midnight timestamp, else null."""
    dotted = F.when(text.rlike(DOTTED_DATE_PATTERN),
                    F.try_to_timestamp(text, F.lit("dd.MM.yyyy")))
    iso = F.when(text.rlike(ISO_DATE_PATTERN),
                 F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.coalesce(dotted, iso).cast("timestamp_ntz")


def parse_card_text(text: Column) -> Column:
    """A card number written as text by the old tool, as a bigint.

    Surrounding white space is removed; plain digits give their value,
    scientific notation gives its value when that is a whole number, and
    anything else (empty, junk, fractions) gives null.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    digits = F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))
    # Whole: the exponent makes up for the decimals, or takes away zeros only.
    exponent = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int")
    decimals = F.length(F.regexp_extract(t, r"\.([0-9]*?)0*[eE]", 1))
    zeros = F.length(F.regexp_extract(t, r"^[0-9]*?(0*)(\.0*)?[eE]", 1))
    whole = (decimals - zeros <= exponent) | t.rlike(r"^0+(\.0*)?[eE]")
    scientific = F.when(t.rlike(SCIENTIFIC_PATTERN) & whole,
                        t.try_cast("decimal(38,0)").try_cast("bigint"))
    return F.coalesce(digits, scientific)


def month_index(ts: Column) -> Column:
    """Months since year 0, for lags between calendar months."""
    return F.year(ts) * 12 + F.month(ts)


def hash_unit(text: Column) -> Column:
    """The first 8 hex digits of the MD5 digest of ``text`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_text(prefix: str, customer_id: Column, item: Column) -> Column:
    """``prefix|customer|item``, the text hashed for splits and folds."""
    return F.concat_ws("|", F.lit(prefix), customer_id.cast("string"), item)


def rating_band(x: Column, lo: Column, q25: Column, q50: Column, q75: Column,
                hi: Column) -> Column:
    """The 1-7 rating ladder: the first matching band wins."""
    return (F.when(x == lo, 1)
            .when((x > q25) & (x <= q50), 3)
            .when((x > q50) & (x <= q75), 4)
            .when((x > q75) & (x <= hi), 5)
            .when((x > lo) & (x <= q25), 2)
            .when(x < lo, 6)
            .when(x > hi, 7))


def join_items(items: Column, sep: str = ", ") -> Column:
    """Join the non-null items of an array into one string."""
    return F.array_join(items, sep)


def split_items(text: Column, sep: str = ",") -> Column:
    """Split a joined list back into a distinct, trimmed array without blanks."""
    parts = F.transform(F.split(text, sep), lambda s: F.trim(s))
    return F.array_distinct(F.array_remove(parts, ""))
