"""Column expressions shared by the warehouse jobs."""

from zipmart.functions.values import (
    add_all,
    city_label,
    is_text_sentinel,
    null_sentinels,
    number_from_text,
    ratio,
    sentinel_as_zero,
    strict_long,
)
from zipmart.functions.zips import is_five_chars, pad_zip, zip_from_int, zip_from_text

__all__ = [
    "add_all",
    "city_label",
    "is_five_chars",
    "is_text_sentinel",
    "null_sentinels",
    "number_from_text",
    "pad_zip",
    "ratio",
    "sentinel_as_zero",
    "strict_long",
    "zip_from_int",
    "zip_from_text",
]
