"""Value cleaning: missing-value markers, text numbers, strict casts and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Missing-value markers used by the sources.
NUMERIC_SENTINEL = -9999
TEXT_SENTINEL = "-9999"
MISSING_NUMBER_TEXT = "."

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def null_sentinels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace whole-cell markers with null: numeric -9999 and text '-9999'.

    Each column is compared with a marker of its own type, so text is never
    compared with a number.  Other types pass unchanged; column order is kept.
    """
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if wanted is not None and field.name not in wanted:
            out.append(col)
        elif isinstance(field.dataType, _NUMERIC):
            out.append(F.nullif(col, F.lit(NUMERIC_SENTINEL).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.nullif(col, F.lit(TEXT_SENTINEL)).alias(field.name))
        else:
            out.append(col)
    return df.select(*out)


def sentinel_as_zero(value: Column) -> Column:
    """A numeric measure with the -9999 marker counted as 0 (nulls stay null)."""
    return F.when(value == NUMERIC_SENTINEL, F.lit(0)).otherwise(value)


def is_text_sentinel(value: Column) -> Column:
    """True where text is exactly the '-9999' marker (null is not)."""
    return value.eqNullSafe(F.lit(TEXT_SENTINEL))


def number_from_text(value: Column) -> Column:
    """A measure delivered as text: '.' is missing, anything else must be a number.

    Under ANSI mode a non-numeric value raises instead of silently becoming null.
    """
    return F.nullif(value, F.lit(MISSING_NUMBER_TEXT)).cast("double")


def strict_long(value: Column, name: str = "value") -> Column:
    """Cast to long through double, raising when the number is not whole (2.7)."""
    as_double = value.cast("double")
    return F.when(as_double.isNull(), F.lit(None).cast("long")).when(
        as_double == F.floor(as_double), as_double.cast("long")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), value.cast("string"))).cast("long"))


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator``; null when either is null or the denominator is 0."""
    scaled = numerator * F.lit(scale) if scale != 1.0 else numerator
    return F.try_divide(scaled.cast("double"), denominator.cast("double"))


def add_all(*terms: Column) -> Column:
    """Sum of the terms; null if any term is null (no coalescing)."""
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def city_label(city: Column, state: Column) -> Column:
    """'City, ST'; null when either part is null."""
    return F.concat(city, F.lit(", "), state)
