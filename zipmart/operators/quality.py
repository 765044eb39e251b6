"""Data-quality checks that return report rows instead of printing.

Every check yields rows of ``(check, subject, observed, expected, passed)``;
:func:`enforce` turns a failed report into an error or a warning, so a load
can be blocked before any table is replaced.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmart.functions import is_five_chars
from zipmart.operators.keys import except_keys

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["check", "subject", "observed", "expected", "passed"]
DEFAULT_ZIP_CEILING = 41859


class QualityCheckError(RuntimeError):
    """Raised when a check fails and the caller asked to block on failure."""


def _report(check: str, subject: str, observed, expected) -> list:
    """The leading report columns; ``passed`` is added by each check."""
    observed = observed.cast("long")
    expected = expected.cast("long")
    return [
        F.lit(check).alias("check"),
        F.lit(subject).alias("subject"),
        observed.alias("observed"),
        expected.alias("expected"),
    ]


def check_key_shape(df: DataFrame, key: str, subject: str) -> DataFrame:
    """Passes when the distinct five-character keys number exactly the rows (so repeats fail)."""
    stats = df.agg(
        F.count_distinct(F.when(is_five_chars(F.col(key)), F.col(key))).alias("_five"),
        F.count("*").alias("_rows"),
    )
    return stats.select(*_report("key_shape", subject, F.col("_five"), F.col("_rows"))).withColumn(
        "passed", F.col("observed") == F.col("expected")
    )


def check_key_ceiling(keys: DataFrame, key: str, ceiling: int = DEFAULT_ZIP_CEILING, subject: str = "all_sources") -> DataFrame:
    """Passes when the distinct non-null keys do not exceed ``ceiling``."""
    stats = keys.agg(F.count_distinct(key).alias("_n"))
    return stats.select(*_report("key_ceiling", subject, F.col("_n"), F.lit(ceiling))).withColumn(
        "passed", F.col("observed") <= F.col("expected")
    )


def check_referential(df: DataFrame, key: str, valid: DataFrame, subject: str = "fact") -> DataFrame:
    """Counts distinct non-null keys absent from ``valid`` (a ``zip_code`` table); passes at zero."""
    orphans = except_keys(df, valid.withColumnRenamed("zip_code", key), key)
    stats = orphans.agg(F.count("*").alias("_n"))
    return stats.select(*_report("referential", subject, F.col("_n"), F.lit(0))).withColumn(
        "passed", F.col("observed") == F.col("expected")
    )


def key_rule(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    """One star-key rule: ``primary_key`` (unique and not null) or ``not_null``; an empty table passes."""
    stats = df.agg(
        F.count("*").alias("rows"),
        F.count(column).alias("non_null"),
        F.count_distinct(column).alias("distinct_values"),
    )
    if rule == "primary_key":
        passed = (F.col("rows") == F.col("non_null")) & (F.col("non_null") == F.col("distinct_values"))
    elif rule == "not_null":
        passed = F.col("rows") == F.col("non_null")
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return stats.select(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "rows",
        "non_null",
        "distinct_values",
        passed.alias("passed"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def enforce(report_rows: list, on_failure: str = "raise", what: str = "quality check") -> list:
    """Act on collected report rows: ``'raise'`` blocks, ``'warn'`` logs and lets the caller go on."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed and on_failure == "raise":
        raise QualityCheckError(f"{what} failed: {failed}")
    for row in failed:
        log.warning("%s failed: %s", what, row.asDict())
    return failed
