"""Potential installs estimated from demographics, for ZIPs that have no roof data.

A ridge regression on the census columns is learnt from the ZIPs with roof
data.  Spark adds up the products of the columns, which are as many as the
model has coefficients squared, and the few equations are solved directly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTORS = (
    "housing_units", "occupied_housing_units", "owner_occupied_housing_units", "family_homes",
    "bachelors_degree_2", "moved_recently", "median_income", "median_age",
)
#: Weight of the penalty on each coefficient, in ZIPs.
PENALTY = 1.0


def _sum_of(terms: list[Column]) -> Column:
    total = F.lit(0.0)
    for term in terms:
        total = total + term
    return total


def estimate_potential_installs(census: DataFrame, roofs: DataFrame) -> DataFrame:
    """Per census ZIP: its measured potential installs, if any, and an estimate from its demographics.

    A measured ZIP is left out of the model behind its own estimate.  Missing
    census values count as the column's mean.  Estimates are null only where
    no other ZIP is measured.
    """
    measured = roofs.groupBy("zip_code").agg(F.sum("potential_installs").alias("measured_installs"))
    scale = census.agg(*[f(c).alias(f"{c}_{n}") for c in PREDICTORS for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    inputs = [F.lit(1.0).alias("x0")]
    for i, c in enumerate(PREDICTORS, start=1):
        centred = (F.col(c).cast("double") - F.lit(scale[f"{c}_mean"])) / F.lit(scale[f"{c}_sd"] or 1.0)
        inputs.append(F.coalesce(centred, F.lit(0.0)).alias(f"x{i}"))
    rows = census.join(measured, "zip_code", "left").select("zip_code", "measured_installs", *inputs)

    xs = [F.col(f"x{i}") for i in range(len(inputs))]
    known = rows.where(F.col("measured_installs").isNotNull())
    pairs = [(i, j) for i in range(len(xs)) for j in range(i, len(xs))]
    sums = known.agg(
        F.count("*"), *[F.sum(xs[i] * xs[j]) for i, j in pairs], *[F.sum(x * F.col("measured_installs")) for x in xs]
    ).first()
    products = np.diag([1e-9] + [PENALTY] * len(PREDICTORS))
    for (i, j), total in zip(pairs, sums[1:], strict=False):
        products[i, j] += total or 0.0
        products[j, i] = products[i, j]
    inverse = np.linalg.inv(products)
    weights = inverse @ np.array([s or 0.0 for s in sums[1 + len(pairs) :]])

    fitted = _sum_of([F.lit(float(w)) * x for w, x in zip(weights, xs, strict=True)])
    # How far a ZIP's own measurement moves its fitted value; taking that part out gives the fit without it.
    pull = _sum_of([F.lit(float(inverse[i, j] * (1 if i == j else 2))) * xs[i] * xs[j] for i, j in pairs])
    without = (fitted - pull * F.col("measured_installs")) / (1 - pull)
    others = F.lit(sums[0]) - F.col("measured_installs").isNotNull().cast("int")
    estimate = F.when(F.col("measured_installs").isNull(), fitted).otherwise(without)
    return rows.select("zip_code", "measured_installs", F.when(others > 0, estimate).alias("estimated_installs"))
