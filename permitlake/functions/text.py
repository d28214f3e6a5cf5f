"""Column functions that cut reference-document text into band sections, entries and model names.

All patterns are Java regular expressions evaluated inside the JVM; ``(?U)`` makes ``\\s`` match
Unicode white space (no-break spaces included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the document format, in the order they are applied:
# zero-width cut after a ')' that is followed by optional white space and a capital (a section marker),
SECTION_CUT = r"(?U)(?<=\))(?=\s*[A-Z])"
# the band code that opens a section: a capital and an optional digit,
BAND_CODE = r"^([A-Z][0-9]?)"
# the permit category tag: '(Cat', optional white space, then A or B,
CATEGORY_TAG = r"(?U)\(Cat\s*([AB])"
# a parenthetical with no line break inside, removed from model names,
PARENTHETICAL = r"\([^)\n]*\)"
# a band code and the white space after it at the start of an entry,
LEADING_BAND = r"(?U)^([A-Z][0-9]?)\s"
LEADING_BAND_AND_SPACE = r"(?U)^[A-Z][0-9]?\s+"
# white space at either end of a string, and a run of white space.
EDGE_SPACE = r"(?U)^\s+|\s+\z"
SPACE_RUN = r"(?U)\s+"
# Zero-width cut after every parenthesis character.
_PAREN_CUT = r"(?<=[()])"

# The nine emission bands, lowest first.
BANDS = ["A1", "A2", "A3", "A4", "B", "C1", "C2", "C3", "C4"]

# Control characters used to protect commas inside parentheticals while splitting.
_ESC = "\u0001"
_ESC_SELF = "\u0001\u0002"
_ESC_COMMA = "\u0001\u0003"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Removes Unicode white space at both ends (``trim`` would keep line breaks and tabs)."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def collapse_space(c: str | Column) -> Column:
    """Every run of Unicode white space becomes one space; the ends are stripped."""
    return strip_space(F.regexp_replace(_col(c), SPACE_RUN, " "))


def band_of(section: str | Column) -> Column:
    """Band code that opens a section, '' when there is none."""
    return F.regexp_extract(strip_space(section), BAND_CODE, 1)


def category_of(item: str | Column) -> Column:
    """'A' or 'B' from the first '(Cat A' / '(Cat B' tag of an entry, NULL without one."""
    return F.nullif(F.regexp_extract(_col(item), CATEGORY_TAG, 1), F.lit(""))


def model_name(item: str | Column) -> Column:
    """Entry text without its single-line parentheticals, stripped."""
    return strip_space(F.regexp_replace(_col(item), PARENTHETICAL, ""))


def first_letter(band: str | Column) -> Column:
    """First character of a band, '' for a NULL or empty band."""
    return F.coalesce(F.substring(_col(band), 1, 1), F.lit(""))


def drop_leading_band(item: Column, band: Column) -> Column:
    """Removes a leading copy of ``band`` followed by white space ('A1 Alto' -> 'Alto')."""
    return F.when(F.regexp_extract(item, LEADING_BAND, 1) == band,
                  F.regexp_replace(item, LEADING_BAND_AND_SPACE, "")).otherwise(item)


def split_sections(text: str | Column) -> Column:
    """Array of the text's pieces cut after each section marker's ')'; piece 0 is the preamble."""
    return F.split(_col(text), SECTION_CUT, -1)


def split_entries(content: str | Column) -> Column:
    """Splits at commas that are not inside a parenthetical.

    A comma does not split when the next parenthesis character after it is ')'. The text is cut
    after every parenthesis character; commas in a chunk that ends with ')' are protected by a
    control-character escape, the rest split, then the escape is undone. Each step is linear in
    the text, where a look-ahead per comma would be quadratic on long lists without parentheses.
    """
    escaped = F.replace(_col(content), F.lit(_ESC), F.lit(_ESC_SELF))
    chunks = F.split(escaped, _PAREN_CUT, -1)
    guarded = F.transform(
        chunks,
        lambda c: F.when(c.endswith(")"), F.replace(c, F.lit(","), F.lit(_ESC_COMMA))).otherwise(c))
    pieces = F.split(F.array_join(guarded, ""), ",", -1)
    return F.transform(
        pieces,
        lambda p: F.replace(F.replace(p, F.lit(_ESC_COMMA), F.lit(",")), F.lit(_ESC_SELF), F.lit(_ESC)))


def band_label(run_number: Column, labels: list[str] | None = None) -> Column:
    """Label of the k-th run: the k-th band, clamped to the last one."""
    labels = labels or BANDS
    arr = F.array(*[F.lit(x) for x in labels])
    return F.element_at(arr, F.least(run_number, F.lit(len(labels))).cast("int"))
