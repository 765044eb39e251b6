"""ZIP-code normalisation as column expressions.

Sources deliver ZIP codes as integers without leading zeros (501 is ZIP 00501),
as padded text, as ZIP+4 or as nine digits.  These expressions turn each form
into the five-character text every table is keyed by.  All are null-safe: a
null key stays null and is later dropped by the validity filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_WIDTH = 5

# The white-space characters removed from text ZIPs: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def pad_zip(text: Column) -> Column:
    """Left-pad with zeros to five characters; longer text is left whole.

    Spark's ``lpad`` truncates text longer than the width, so it is guarded.
    """
    return F.when(F.length(text) < ZIP_WIDTH, F.lpad(text, ZIP_WIDTH, "0")).otherwise(text)


def zip_from_int(value: Column) -> Column:
    """An integer ZIP as five-character text: 501 -> '00501', 123456 -> '123456'."""
    return pad_zip(value.cast("string"))


def zip_from_text(value: Column, short_zips: bool = True) -> Column:
    """Normalise a dirty text ZIP.

    All white space is removed, then (with ``short_zips``) the first five
    characters are kept, then the result is zero-padded to five:
    ``'\\t2134 '`` -> ``'02134'``, ``'94110-1234'`` -> ``'94110'``.
    """
    text = F.translate(value, WHITE_SPACE, "")
    if short_zips:
        text = F.substring(text, 1, ZIP_WIDTH)
    return pad_zip(text)


def is_five_chars(key: Column) -> Column:
    """True where the key has exactly five characters."""
    return F.length(key) == ZIP_WIDTH
