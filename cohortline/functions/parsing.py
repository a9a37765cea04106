"""Parsers that convert raw form strings to typed values.

Parsers never raise, regardless of the session's ANSI, time zone or parser settings: invalid input
returns null. Each validates the format before casting, because a failed ``try_cast`` incurs a JVM
exception and many columns consist mostly of missing values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that staff enter for a missing answer: a dash, or "doesn't know / doesn't answer".
MISSING_VALUE_MARKERS = ("-", "NS/NC")

_PADDED_DATE_PATTERN = r"\A\d\d-\d\d-[1-9]\d\d\d"
_LENIENT_DATE_PATTERN = r"(?s)\A *+(\d{1,2})- *+(\d{1,2})- *+(?=0{0,3}[1-9])(\d{1,4}).*"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_INTEGER_PATTERN = r"\A[ \t]*+(?!-0*+2147483648)[+-]?\d++[ \t]*+\z"
# Fast path: these cover nearly all rating scale answers, and a set lookup is far cheaper than a regex.
_SMALL_INTEGERS = [str(number) for number in range(13)]
_DECIMAL_PATTERN = r"\A[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+\z"


def without_markers(text: Column) -> Column:
    """Replace missing-value markers (exact match) with null. Empty strings are preserved."""
    return F.when(~text.isin(*MISSING_VALUE_MARKERS), text)


def answer(text: Column) -> Column:
    """Replace missing-value markers and empty strings with null."""
    return F.when(~text.isin("", *MISSING_VALUE_MARKERS), text)


def read_date(text: Column) -> Column:
    """Parse ``day-month-year``, allowing unpadded numbers, spaces before them and trailing text.

    The first one to four digits of the year are taken literally: ``3-2-21`` parses as year 21.
    """
    padded_iso = F.concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    # The cast requires a year of four to seven digits, which prepending three zeros guarantees.
    lenient_iso = F.regexp_replace(text, _LENIENT_DATE_PATTERN, "000$3-$2-$1")
    iso = F.when(text.rlike(_PADDED_DATE_PATTERN), padded_iso).when(
        text.rlike(_LENIENT_DATE_PATTERN), lenient_iso
    )
    return F.when(F.octet_length(text) >= len("1-1-1"), iso).try_cast("date")


def read_timestamp_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp and return its date."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.substr(1, 10)).try_cast("date")


def read_integer(text: Column) -> Column:
    """Parse an optionally signed integer with an absolute value of at most 2,147,483,647."""
    return F.when(
        text.isin(_SMALL_INTEGERS) | text.rlike(_INTEGER_PATTERN), text.try_cast("int")
    )


def read_double(text: Column) -> Column:
    """Parse a finite number with ``.`` as the decimal separator and an optional exponent."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace infinity and NaN with null."""
    # ``x % inf`` is x for finite values and NaN otherwise. Checking with ``when`` would evaluate
    # the expression twice.
    return F.nanvl(number % float("inf"), F.lit(None))


def parse_boolean(text: Column, true_value: str, false_value: str) -> Column:
    """Map exact matches of ``true_value`` and ``false_value`` to booleans, and the rest to null."""
    return F.when(text == true_value, True).when(text == false_value, False)


def read_yes_no(text: Column) -> Column:
    """Parse a yes/no answer as a boolean."""
    return parse_boolean(text, "Sí", "No")


def read_checkbox(text: Column) -> Column:
    """Parse a checkbox value as a boolean."""
    return parse_boolean(text, "TRUE", "FALSE")
