"""Minimum covariance determinant (MCD) outlier distances per group, using only DataFrame operations.

The estimate is the mean and covariance of the most tightly clustered subset of a group, which makes it robust to
outliers. It is fitted with concentration steps (C-steps): keep the rows nearest to the current estimate, re-estimate,
and repeat while the determinant decreases (Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance
determinant estimator", Technometrics 1999). The initial estimate uses each feature's median and quartiles.

Each step is one aggregation over all rows of all groups. Rows are aggregated into narrow distance bins and the nearest
bins are then summed, so no task has to sort or hold a whole group. The estimates are stored in a separate table.
"""

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import materialize, scratch_workspace

_BINS_PER_DOUBLING = 8
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 20


def with_robust_distances(
    df: DataFrame,
    group_columns: Sequence[str],
    std_floors: Mapping[str, float],
    support: float = 0.6,
    least_rows: int = 50,
) -> DataFrame:
    """Add ``distance``, each row's squared Mahalanobis distance from the robust estimate of its group.

    ``std_floors`` maps each feature column to a standard deviation whose square is added to its variance. This keeps
    the covariance invertible when a feature is constant among inliers. ``support`` is the fraction of a group used to
    fit the estimate. Null is a regular grouping value. Groups with fewer than ``least_rows`` rows fall back to the
    global estimate. The distance is null if the whole table is also too small, or if the row has a null feature.
    """
    features = list(std_floors)
    grouped = df.withColumn("group", F.xxhash64(F.to_json(F.struct(*group_columns))))
    # Also add every row to the null group, which provides the global estimate.
    points = grouped.dropna(subset=features).select(
        F.expr("explode(array(group, NULL)) AS group"), *features
    )
    with scratch_workspace(df.sparkSession, "outliers") as store:
        estimates = store(
            _compute_initial_estimates(points, std_floors, least_rows), "estimates"
        )
        for _ in range(_MAX_ITERATIONS):
            estimates = store(
                _run_concentration_step(points, estimates, std_floors, support),
                "estimates",
            )
            if estimates.filter(F.col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
                break
        estimates = materialize(
            estimates.select("group", "centre", "precision"), "estimates"
        )

    keyed = lookup_join(
        grouped, estimates.selectExpr("group", "group AS judged_by"), ["group"], "left"
    )
    with_estimates = lookup_join(
        keyed, estimates.withColumnRenamed("group", "judged_by"), ["judged_by"], "left"
    )
    return with_estimates.select(
        *df.columns, _squared_mahalanobis(features).alias("distance")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the ``probability`` quantile of the chi-square distribution with ``dof`` degrees of freedom."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _compute_initial_estimates(
    points: DataFrame, std_floors: Mapping[str, float], least_rows: int
) -> DataFrame:
    # An exact percentile holds every distinct value in memory, so round to a fraction of the floor to limit them.
    rounded = {
        name: F.rint(F.col(name) * 8 / floor) * floor / 8
        for name, floor in std_floors.items()
    }
    quartiles = [
        F.percentile(value, [0.25, 0.5, 0.75]).alias(name)
        for name, value in rounded.items()
    ]
    summary = (
        points.groupBy("group")
        .agg(F.count("*").alias("n_rows"), *quartiles)
        .filter(F.col("n_rows") >= least_rows)
    )
    # Outliers tend to be one-sided, so estimate the variance from the quartile nearer to the median.
    variance = "pow(least({0}[1] - {0}[0], {0}[2] - {0}[1]) / 0.6745, 2)"
    cells = (
        variance.format(row) if row == column else "0D"
        for row in std_floors
        for column in std_floors
    )
    medians = (f"{name}[1]" for name in std_floors)
    estimates = summary.selectExpr(
        "group",
        "n_rows",
        f"{_array_sql(medians)} AS centre",
        f"{_array_sql(cells)} AS covariance",
    )
    return _invert_covariance(estimates, std_floors).withColumn(
        "log_determinant", F.lit(math.inf)
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    std_floors: Mapping[str, float],
    support: float,
) -> DataFrame:
    """Refit on the nearest ``support`` fraction of each group; ``gain`` is the decrease in log determinant."""
    features, dim = list(std_floors), len(std_floors)
    terms = {f"m{row}": features[row] for row in range(dim)}
    terms |= {
        f"m{row}_{column}": f"{features[row]} * {features[column]}"
        for row, column in _upper_triangle(dim)
    }
    distance_bin = F.floor(
        _BINS_PER_DOUBLING * F.log2(_squared_mahalanobis(features) + 0.01)
    ).alias("shell")
    bin_totals = (
        lookup_join(points, estimates, ["group"])
        .groupBy(
            "group", "n_rows", F.col("log_determinant").alias("earlier"), distance_bin
        )
        .agg(
            F.count("*").alias("in_shell"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
        )
    )
    # The bin that crosses the support cutoff gets a fractional weight.
    preceding_count = F.sum("in_shell").over(
        Window.partitionBy("group").orderBy("shell")
    ) - F.col("in_shell")
    weight = F.least(
        F.lit(1.0), (support * F.col("n_rows") - preceding_count) / F.col("in_shell")
    )
    means = (
        bin_totals.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("group", "n_rows", "earlier")
        .agg(
            *(
                F.expr(f"sum(weight * {name}) / sum(weight * in_shell) AS {name}")
                for name in terms
            )
        )
    )
    # Consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
    correction = support / _chi_square_cdf(chi_square_quantile(support, dim), dim + 2)
    cells = (
        f"{correction}D * (m{min(row, column)}_{max(row, column)} - m{row} * m{column})"
        for row, column in itertools.product(range(dim), repeat=2)
    )
    centre = _array_sql(f"m{row}" for row in range(dim))
    moments = means.selectExpr(
        "group",
        "n_rows",
        "earlier",
        f"{centre} AS centre",
        f"{_array_sql(cells)} AS covariance",
    )
    return (
        _invert_covariance(moments, std_floors)
        .withColumn("gain", F.expr("earlier - log_determinant"))
        .drop("earlier")
    )


def _invert_covariance(
    estimates: DataFrame, std_floors: Mapping[str, float]
) -> DataFrame:
    """Regularize the flattened ``covariance`` matrix and replace it with ``precision`` and ``log_determinant``."""
    dim = len(std_floors)
    ridge = _array_sql(
        f"{std_floors[row] ** 2 * (row == column)}D"
        for row in std_floors
        for column in std_floors
    )
    # Gauss-Jordan elimination in place; the determinant is the product of the pivots.
    pivot = f"s.m[k * {dim + 1}]"
    row_entry = f"s.m[i - i % {dim} + k]"
    column_entry = f"s.m[k * {dim} + i % {dim}]"
    inverse = f"""aggregate(
        sequence(0, {dim - 1}),
        named_struct('m', zip_with(covariance, {ridge}, (cell, floor) -> cell + floor), 'log', 0D),
        (s, k) -> named_struct(
            'm', transform(s.m, (cell, i) -> CASE
                WHEN i = k * {dim + 1} THEN 1 / {pivot}
                WHEN i div {dim} = k THEN cell / {pivot}
                WHEN i % {dim} = k THEN -cell / {pivot}
                ELSE cell - {row_entry} * {column_entry} / {pivot} END),
            'log', s.log + ln({pivot})))"""
    return estimates.selectExpr(
        "*", f"inline(array({inverse})) AS (precision, log_determinant)"
    ).drop("covariance")


def _squared_mahalanobis(features: Sequence[str]) -> Column:
    deltas = [f"({name} - centre[{index}])" for index, name in enumerate(features)]
    terms = (
        f"{1 if row == column else 2} * precision[{row * len(deltas) + column}] * {deltas[row]} * {deltas[column]}"
        for row, column in _upper_triangle(len(deltas))
    )
    return F.expr(" + ".join(terms))


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _upper_triangle(dim: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(dim), 2))
