"""Compute Gaussian sufficient statistics in a single aggregation, regardless of row count."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Moments:
    """Sums of pairwise feature products, additive across groups. Feature 0 is the constant 1."""

    sums: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.sums + other.sums)

    @property
    def count(self) -> int:
        return int(self.sums[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.sums[0, 1:] / self.count

    @property
    def covariance(self) -> np.ndarray:
        return self.sums[1:, 1:] / self.count - np.outer(self.mean, self.mean)


def collect_moments(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Collect the moments of each non-empty group. Keys must be low-cardinality, such as months."""
    terms = ["1D", *features]
    upper_indices = np.triu_indices(len(terms))
    products = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
    )
    totals = (
        df.groupBy(*keys).agg(expr(f"array({products}) AS sums")).filter("sums[0] > 0")
    )
    moments_by_key = {}
    for *key, sums in totals.collect():
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix[upper_indices[::-1]] = sums
        moments_by_key[tuple(key)] = Moments(matrix)
    return moments_by_key


def clip_sql(expression: str, limit: float) -> str:
    """Return SQL that clips an expression to ``[-limit, limit]`` and replaces null and NaN with zero."""
    return (
        f"greatest(-{limit}D, least({limit}D, coalesce(nanvl({expression}, 0D), 0D)))"
    )
