"""Least-squares fit of an additive unit + month + year effects model.

Model: ``y = a[unit] + b[month] + c[year]`` fitted by ordinary least squares.
The unit effects are absorbed by demeaning within each unit (Frisch-Waugh-
Lovell), so the only system to solve has one unknown per month and per year
level.  Spark computes, in two aggregations, the within-unit Gram matrix
``G = sum z z' - sum_u c_u c_u' / n_u`` and ``r = sum z y - sum_u c_u ybar_u``
(``z`` is a row's month and year indicators, ``c_u`` a unit's indicator counts);
these are bounded by the number of levels, not by the data.  The small system
is solved with a pseudo-inverse, and its null space tells which fitted values
the data determine: the value for (unit, month, year) is unique exactly when
``z - c_u / n_u`` is orthogonal to that null space.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class EffectsFit:
    months: list[int]
    years: list[int]
    beta: np.ndarray  # one coefficient per level, months first
    null_space: np.ndarray  # columns span the null space of G
    units: DataFrame  # unit, n, ybar, frac_<k> (share of the unit's rows at level k)
    unit_col: str

    @property
    def levels(self) -> list[tuple[str, int]]:
        return [("month", m) for m in self.months] + [("year", y) for y in self.years]

    def _level_lookup(self, col: Column, values: Sequence[int], coeffs: Sequence[float]) -> Column:
        out = None
        for v, b in zip(values, coeffs):
            out = F.when(col == v, F.lit(float(b))) if out is None else out.when(col == v, F.lit(float(b)))
        return out if out is not None else F.lit(None).cast("double")

    def predict(self, df: DataFrame, month: str = "month", year: str = "year", tol: float = 1e-7) -> DataFrame:
        """Add ``fitted`` (log scale) to rows of ``df``; NULL where the data leave it undetermined."""
        k_m = len(self.months)
        beta_m, beta_y = self.beta[:k_m], self.beta[k_m:]
        joined = df.join(self.units, self.unit_col, "left")
        frac = [F.col(f"_frac_{i}") for i in range(len(self.levels))]
        zbar_beta = sum((f * F.lit(float(b)) for f, b in zip(frac, self.beta)), F.lit(0.0))
        z_beta = self._level_lookup(F.col(month), self.months, beta_m) + self._level_lookup(
            F.col(year), self.years, beta_y
        )
        fitted = F.col("_ybar") + z_beta - zbar_beta
        determined = F.col("_n").isNotNull() & z_beta.isNotNull()
        for j in range(self.null_space.shape[1]):
            vec = self.null_space[:, j]
            z_v = self._level_lookup(F.col(month), self.months, vec[:k_m]) + self._level_lookup(
                F.col(year), self.years, vec[k_m:]
            )
            zbar_v = sum((f * F.lit(float(v)) for f, v in zip(frac, vec)), F.lit(0.0))
            determined = determined & (F.abs(z_v - zbar_v) < F.lit(tol))
        out = joined.withColumn("fitted", F.when(determined, fitted))
        return out.drop("_n", "_ybar", *[f"_frac_{i}" for i in range(len(self.levels))])


def fit_effects(rows: DataFrame, unit: str, y: str, month: str = "month", year: str = "year") -> EffectsFit:
    """Fit ``y ~ unit + month + year`` by least squares over ``rows`` (no NULL ``y``).

    Two small collected aggregations over (month, year) cells: one gives the
    levels and every row-level sum, the other (rows joined to their unit's
    level shares) every unit-level sum.
    """
    # Both aggregations below read the same rows; keep them for the fit only.
    rows = rows.persist()
    cells = rows.groupBy(month, year).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")
    ).collect()
    months = sorted({c[month] for c in cells})
    years = sorted({c[year] for c in cells})
    pos = {("m", m): i for i, m in enumerate(months)}
    pos.update({("y", yv): len(months) + i for i, yv in enumerate(years)})
    k = len(pos)

    # Row-level sums: sum z z' and sum z y, from the cell counts and sums.
    gram = np.zeros((k, k))
    rhs = np.zeros(k)
    for c in cells:
        i, j = pos[("m", c[month])], pos[("y", c[year])]
        gram[i, i] += c["n"]
        gram[j, j] += c["n"]
        gram[i, j] += c["n"]
        gram[j, i] += c["n"]
        rhs[i] += c["sy"]
        rhs[j] += c["sy"]

    indicators = [F.col(month) == m for m in months] + [F.col(year) == yv for yv in years]
    units = rows.groupBy(unit).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(y).alias("_ybar"),
        *[F.sum(ind.cast("double")).alias(f"_c_{i}") for i, ind in enumerate(indicators)],
    )
    unit_table = units.select(
        unit, "_n", "_ybar", *[(F.col(f"_c_{i}") / F.col("_n")).alias(f"_frac_{i}") for i in range(k)]
    ).persist()  # predictions join it again, after the rows themselves are released
    # Unit-level sums, taken through the rows of each (month, year) cell:
    # sum_u c_u c_u' / n_u = sum_rows z_r (c_u / n_u)' and sum_u c_u ybar_u = sum_rows z_r ybar_u.
    through_rows = (
        rows.select(unit, month, year)
        .join(unit_table, unit)
        .groupBy(month, year)
        .agg(F.sum("_ybar").alias("_sybar"), *[F.sum(f"_frac_{i}").alias(f"_sf_{i}") for i in range(k)])
        .collect()
        if k
        else []
    )
    for c in through_rows:
        for i in (pos[("m", c[month])], pos[("y", c[year])]):
            rhs[i] -= c["_sybar"]
            for j in range(k):
                gram[i, j] -= c[f"_sf_{j}"]
    rows.unpersist()
    gram = (gram + gram.T) / 2.0
    if k:
        eigval, eigvec = np.linalg.eigh(gram)
        cutoff = max(eigval.max(), 1.0) * 1e-10
        beta = np.linalg.pinv(gram, rcond=1e-10, hermitian=True) @ rhs
        null_space = eigvec[:, eigval <= cutoff]
    else:
        beta, null_space = np.zeros(0), np.zeros((0, 0))
    return EffectsFit(months, years, beta, null_space, unit_table, unit)
