"""Text clean-up expressions for the raw extract columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the cleaning collapses besides spaces: tab, line breaks, vertical
# tab, form feed and the non-breaking space U+00A0.
_OTHER_SPACE = "\t\n\r\u000B\f\u00A0"


def clean_text(col: Column | str) -> Column:
    """Collapse white-space runs to one space, trim, and turn blanks into null."""
    c = F.col(col) if isinstance(col, str) else col
    # Few texts have any, and looking for them is much cheaper than changing every text.
    untidy = reduce(Column.__or__, [c.contains(space) for space in ("  ", *_OTHER_SPACE)])
    collapsed = F.when(untidy, F.regexp_replace(c, f"[ {_OTHER_SPACE}]+", " ")).otherwise(c)
    return F.nullif(F.trim(collapsed), F.lit(""))


def normalize_zip(col: Column) -> Column:
    """First five characters when the text starts with five digits; '00000' is null."""
    five = F.regexp_extract(col, "^([0-9]{5})", 1)
    return F.when((five != "") & (five != "00000"), five)


def to_number(col: Column) -> Column:
    """Decimal text as a double; anything else ('7d', '0x1p3', 'NaN') is null."""
    return F.when(F.trim(col).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), col.try_cast("double"))


def normalize_district(col: Column, upper: int) -> Column:
    """A whole number from 1 to ``upper`` as smallint, else null ('3.0' gives 3)."""
    number = to_number(col)
    valid = number.between(1, upper) & ((number % F.lit(1.0)) == 0)
    return F.when(valid, number.cast("smallint"))


def yes_no(col: Column) -> Column:
    """'Y' gives true, 'N' false, anything else null."""
    return F.when(col == "Y", F.lit(True)).when(col == "N", F.lit(False))


def starts_with_ci(col: Column, prefix: str) -> Column:
    """Case-insensitive prefix test (null-safe: null text gives null)."""
    return F.lower(col).startswith(prefix.lower())
