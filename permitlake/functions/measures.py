"""Parsing of the auction feed's text measures into exact decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type of a parsed measure; sums over it stay exact and independent of row order.
MEASURE_TYPE = "decimal(28,8)"
# Exact type of a monthly sum of measures.
SUM_TYPE = "decimal(38,8)"

# ASCII white space that may pad a measure: space, tab, line feed, carriage return, vertical tab, form feed.
_ASCII_SPACE = "[ \\t\\n\\r\\x0B\\f]*"
# A plain number: optional sign, digits with an optional fraction, optional exponent ('1.2e5').
_PLAIN_NUMBER = "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A number whose integer part is grouped in thousands ('1,204', '12,345.5').
_GROUPED_NUMBER = "[+-]?[0-9]{1,3}(?:,[0-9]{3})+(?:\\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"

PLAIN_MEASURE = f"^{_ASCII_SPACE}({_PLAIN_NUMBER}){_ASCII_SPACE}\\z"
GROUPED_MEASURE = f"^{_ASCII_SPACE}({_PLAIN_NUMBER}|{_GROUPED_NUMBER}){_ASCII_SPACE}\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_text(raw: Column, thousands: bool) -> Column:
    """The number in a measure's text, without padding and thousands commas; '' when there is none."""
    number = F.regexp_extract(raw, GROUPED_MEASURE if thousands else PLAIN_MEASURE, 1)
    return F.replace(number, F.lit(","), F.lit("")) if thousands else number


def _bare_digits(raw: Column) -> Column:
    """True for the common case, up to 18 digits and nothing else: a translate instead of a regular
    expression. These always fit the decimal type."""
    return F.length(raw).between(1, 18) & (F.translate(raw, "0123456789", "") == "")


def is_measure(c: str | Column, thousands: bool = False) -> Column:
    """Whether the text is a number of any size; False for NULL."""
    raw = _col(c)
    return F.coalesce(_bare_digits(raw) | (_number_text(raw, thousands) != ""), F.lit(False))


def measure_value(c: str | Column, thousands: bool = False) -> Column:
    """Text measure -> the nearest DOUBLE, whatever its size; NULL when the text is not a number.
    Accepts what :func:`parse_measure` accepts."""
    number = _number_text(_col(c), thousands)
    return F.when(number != "", number.try_cast("double"))


def large_measure(c: str | Column, thousands: bool = False) -> Column:
    """The measure as DOUBLE when it is a number beyond the exact decimal type, else NULL."""
    return F.when(parse_measure(c, thousands).isNull() & is_measure(c, thousands), measure_value(c, thousands))


def parse_measure(c: str | Column, thousands: bool = False) -> Column:
    """Text measure -> exact decimal, NULL when the text is not a number.

    Only ASCII white space around the number is ignored, so a no-break space, '', '-', 'n/a' or a
    thousands comma all give NULL. With ``thousands=True`` commas that group the integer part in
    threes are accepted and dropped. Values beyond the decimal range also give NULL; see
    :func:`large_measure`.
    """
    raw = _col(c)
    number = _number_text(raw, thousands)
    return (F.when(_bare_digits(raw), raw.cast(MEASURE_TYPE))
            .when(number != "", number.try_cast(MEASURE_TYPE)))


def measure_outcome(c: str | Column, thousands: bool = False) -> Column:
    """'null', 'failed' or 'parsed' for one text measure."""
    raw = _col(c)
    return (F.when(raw.isNull(), F.lit("null"))
            .when(~is_measure(raw, thousands), F.lit("failed"))
            .otherwise(F.lit("parsed")))
