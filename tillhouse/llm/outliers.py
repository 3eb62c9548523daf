"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using aggregations.

The estimate is the mean and covariance of the half of a cohort with the smallest covariance
determinant. Concentration steps (Rousseeuw and Van Driessen, 1999) approximate it from two fixed
initial estimates: each C-step refits on the half that is closest under the current fit.

Each step is one aggregation over all points. Points are summed into narrow distance bins (the
``shell`` column), which are taken in ascending order until they cover half the cohort, with a
fractional weight for the last bin. No cohort is sorted or collected, ties are weighted equally, and
the fits stay in a DataFrame.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from tillhouse.operators.joins import Lookup

_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(100 + int(value))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


class RobustFit:
    """Reweighted MCD fit per ``cohort`` of materialized points with columns ``x0``, ``x1``, ...

    ``floors`` holds a standard deviation per dimension, whose square is added to the scatter
    diagonal. Without this regularization, a feature that is 0 for most of a cohort would give every
    other value an infinite distance. Iteration stops when no log determinant decreases by at least
    ``tolerance``, or after ``max_steps``.
    """

    def __init__(
        self,
        points: DataFrame,
        floors: Sequence[float],
        tolerance: float = 0.01,
        max_steps: int = 30,
    ):
        self._floors = floors
        self._axes = range(len(floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._terms = {
            "n": "1D",
            **{f"sum{i}": f"x{i}" for i in self._axes},
            **{f"sum{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs},
        }
        self._sums = [
            expr(f"sum({term}) AS {name}") for name, term in self._terms.items()
        ]

        fits = Lookup(self._starts(points), "cohort")
        gain = F.max(col("last_log_det") - col("log_det"))
        for _ in range(max_steps):
            fits = Lookup(self._concentrated(points, fits), "cohort", gain=gain)
            if (fits.measured["gain"] or 0) < tolerance:
                break
        self._fits = Lookup(self._reweighted(points, fits.table), "cohort")

    @property
    def estimates(self) -> DataFrame:
        """Return ``(cohort, center, scatter, log_det)``, with ``scatter`` in row-major order."""
        center = array(*(f"center{i}" for i in self._axes)).alias("center")
        return self._fits.table.select("cohort", center, "scatter", "log_det")

    def with_distances(self, points: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis ``distance``, null for a cohort that has no estimate."""
        return self._scored(self._fits.join(points, "left"), *points.columns)

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial fits: mean with covariance, and medians with a floors-only scatter."""
        medians = array(*(percentile_approx(f"x{i}", 0.5, 1000) for i in self._axes))
        cohort_stats = points.groupBy("cohort").agg(
            *self._sums, medians.alias("medians")
        )
        initial_stats = cohort_stats.withColumn(
            "start", explode(lit(["mean", "median"]))
        )
        is_mean_start = col("start") == "mean"
        center = when(is_mean_start, self._mean()).otherwise(col("medians"))
        scatter = when(is_mean_start, self._scatter(1.0)).otherwise(self._scatter(0.0))
        fits = self._inverted(initial_stats, center, scatter, "start")
        return fits.withColumn("log_det", lit(math.inf))

    def _concentrated(self, points: DataFrame, fits: Lookup) -> DataFrame:
        keys = ["cohort", "start", "last_log_det"]
        joined = fits.join(points).withColumn("last_log_det", col("log_det"))
        distance_bin = floor(_SHELLS_PER_DOUBLING * log2(col("distance") + 1e-9))
        bin_sums = (
            self._scored(joined, *keys, *(f"x{i}" for i in self._axes))
            .groupBy(*keys, distance_bin.alias("shell"))
            .agg(*self._sums)
        )
        fit_window = Window.partitionBy("cohort", "start")
        support_size = floor((F.sum("n").over(fit_window) + len(self._axes) + 1) / 2)
        n_preceding = F.sum("n").over(fit_window.orderBy("shell")) - col("n")
        support_sums = (
            bin_sums.withColumn(
                "share", least((support_size - n_preceding) / col("n"), lit(1.0))
            )
            .filter(col("share") > 0)
            .groupBy(keys)
            .agg(*(expr(f"sum(share * {name}) AS {name}") for name in self._terms))
        )
        return self._inverted(
            support_sums, self._mean(), self._scatter(1.0), *keys[1:], *self._terms
        )

    def _reweighted(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Refit on all inliers of the best raw fit, to use far more than half of the cohort."""
        rank = row_number().over(
            Window.partitionBy("cohort").orderBy("log_det", "start")
        )
        best_fits = fits.withColumn("rank", rank).filter("rank = 1")
        raw_fits = self._inverted(
            best_fits, self._mean(), self._scatter(self._consistency(0.5))
        )
        inliers = self._scored(
            Lookup(raw_fits, "cohort").join(points), *points.columns
        ).filter(
            col("distance")
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        )
        scatter = self._scatter(self._consistency(_REWEIGHTING_QUANTILE))
        return self._inverted(
            inliers.groupBy("cohort").agg(*self._sums), self._mean(), scatter
        )

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor for a normal cohort trimmed to its central ``fraction``."""
        n_dims = len(self._axes)
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_dims), n_dims + 2
        )

    def _mean(self) -> Column:
        return expr(f"array({', '.join(f'sum{i} / n' for i in self._axes)})")

    def _scatter(self, factor: float) -> Column:
        cells = (
            f"{factor}D * (sum{min(i, j)}_{max(i, j)} / n - sum{i} * sum{j} / (n * n))"
            + (f" + {self._floors[i] ** 2}D" if i == j else "")
            for i in self._axes
            for j in self._axes
        )
        return expr(f"array({', '.join(cells)})")

    def _inverted(
        self, sums: DataFrame, center: Column, scatter: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Return fits with the center and inverse scatter as scalar columns, for better codegen."""
        fits = sums.select(
            "cohort",
            *passthrough_cols,
            center.alias("center"),
            scatter.alias("scatter"),
        )
        inverse = inline(array(_invert_matrix(col("scatter"), len(self._axes))))
        return fits.select("*", inverse).selectExpr(
            "cohort",
            *passthrough_cols,
            "scatter",
            "log_det",
            *(f"get(center, {i}) AS center{i}" for i in self._axes),
            *(
                f"get(cells, {i * len(self._axes) + j}) AS inverse{i}_{j}"
                for i, j in self._pairs
            ),
        )

    def _scored(self, fitted_points: DataFrame, *passthrough_cols: str) -> DataFrame:
        offsets = (f"x{i} - center{i} AS offset{i}" for i in self._axes)
        quadratic_form = " + ".join(
            f"{1 if i == j else 2} * inverse{i}_{j} * offset{i} * offset{j}"
            for i, j in self._pairs
        )
        return fitted_points.selectExpr("*", *offsets).selectExpr(
            *passthrough_cols, f"{quadratic_form} AS distance"
        )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination into ``(cells, log_det)``."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["cells"]
        pivot = cells[k * size + k]

        def update_cell(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(cells, update_cell).alias("cells"), log_det.alias("log_det")
        )

    initial_state = struct(matrix.alias("cells"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)
