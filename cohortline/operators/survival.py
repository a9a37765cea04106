"""Survival estimates and tests for right-censored times in whole days.

Subjects are first aggregated per distinct time, so window functions run only over those counts.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.operators.rows import create_local_df


def kaplan_meier(
    subjects: DataFrame, group_col: str, time_col: str, event_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier estimate and Greenwood standard error per group and event time."""
    time_window = Window.partitionBy(group_col).orderBy(time_col)
    reverse_time_window = Window.partitionBy(group_col).orderBy(F.desc(time_col))
    deaths = F.col("n_deaths")
    at_risk = F.col("n_at_risk")
    survival = F.product(1 - deaths / at_risk).over(time_window)
    greenwood_sum = F.sum(F.try_divide(deaths / at_risk, at_risk - deaths)).over(
        time_window
    )
    return (
        subjects.groupBy(group_col, time_col)
        .agg(F.count("*").alias("n_leaving"), F.count_if(event_col).alias("n_deaths"))
        .withColumn("n_at_risk", F.sum("n_leaving").over(reverse_time_window))
        .where(deaths > 0)
        .select(
            group_col,
            time_col,
            at_risk,
            deaths,
            survival.alias("survival"),
            F.when(deaths < at_risk, survival * F.sqrt(greenwood_sum)).alias(
                "std_error"
            ),
        )
    )


def log_rank(
    subjects: DataFrame, test_col: str, group_col: str, time_col: str, event_col: str
) -> DataFrame:
    """Run a one-vs-rest log-rank test for each group in ``test_col``. Assumes few groups per test.

    While a group's number at risk is constant, its expected deaths and their variance follow from
    cumulative sums over the whole test, so each group is evaluated only at its own observed times.
    """
    test_window = Window.partitionBy(test_col).orderBy(time_col)
    group_window = Window.partitionBy(test_col, group_col).orderBy(time_col)
    total_exits = F.sum("leaving")
    deaths = F.col("deaths")
    at_risk = F.col("at_risk")
    group_at_risk = F.col("own_at_risk").cast("double")
    hazard = deaths / at_risk
    tie_correction = F.coalesce(
        F.try_divide(at_risk - F.col("all_deaths"), at_risk - 1), F.lit(0.0)
    )
    terms = {
        "hazard": hazard,
        "linear": hazard * tie_correction,
        "square": hazard * tie_correction / at_risk,
    }
    increments = {
        name: F.col(name) - F.lag(name, default=0.0).over(group_window)
        for name in terms
    }
    excess_deaths = F.col("n_deaths") - F.col("expected_deaths")
    # The variance is a difference of cumulative sums, so a true zero appears as rounding error.
    has_variance = F.col("variance") > 1e-9 * F.col("expected_deaths")
    return (
        subjects.groupBy(test_col, group_col, time_col)
        .agg(F.count("*").alias("leaving"), F.count_if(event_col).alias("deaths"))
        .withColumns(
            {
                "all_deaths": F.sum(deaths).over(
                    Window.partitionBy(test_col, time_col)
                ),
                "at_risk": total_exits.over(test_window.orderBy(F.desc(time_col))),
                "own_at_risk": total_exits.over(group_window.orderBy(F.desc(time_col))),
            }
        )
        .withColumns(
            {name: F.sum(term).over(test_window) for name, term in terms.items()}
        )
        .withColumns(increments)
        .groupBy(test_col, group_col)
        .agg(
            total_exits.alias("n_patients"),
            F.sum(deaths).alias("n_deaths"),
            F.sum(group_at_risk * F.col("hazard")).alias("expected_deaths"),
            F.sum(
                group_at_risk * (F.col("linear") - group_at_risk * F.col("square"))
            ).alias("variance"),
        )
        .withColumn(
            "chi_square", F.when(has_variance, excess_deaths**2 / F.col("variance"))
        )
        .drop("variance")
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square probability of ``statistic``, using its finite series."""
    half_statistic = statistic / 2
    if half_statistic <= 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(n * math.log(half_statistic) - half_statistic - math.lgamma(n + 1))
        for n in powers
    )
    return series + dof % 2 * math.erfc(math.sqrt(half_statistic))


def _joint_test(
    exits: np.ndarray, deaths: np.ndarray
) -> tuple[float | None, int, float | None]:
    """Return the statistic, degrees of freedom and p-value from (ascending time, group) counts."""
    at_risk = exits[::-1].cumsum(axis=0)[::-1]
    total_at_risk = at_risk.sum(axis=1)
    total_deaths = deaths.sum(axis=1)
    proportions = at_risk / total_at_risk[:, None]
    variance_weights = (
        total_deaths * (total_at_risk - total_deaths) / np.maximum(total_at_risk - 1, 1)
    )
    covariance = (
        np.diag(variance_weights @ proportions)
        - (proportions.T * variance_weights) @ proportions
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    is_nonzero = eigenvalues > 1e-12 * total_deaths.sum()
    if not is_nonzero.any():
        return None, 0, None
    projected_excess = (deaths.sum(axis=0) - total_deaths @ proportions) @ eigenvectors[
        :, is_nonzero
    ]
    statistic = float((projected_excess**2 / eigenvalues[is_nonzero]).sum())
    dof = int(is_nonzero.sum())
    return statistic, dof, chi_square_p_value(statistic, dof)


def joint_log_rank(
    subjects: DataFrame, test_col: str, group_col: str, time_col: str, event_col: str
) -> DataFrame:
    """Run a k-sample log-rank test for each value of ``test_col``. Assumes few groups per test.

    Only the counts per group and day are collected to the driver. Returns ``joint_chi_square``,
    ``degrees_of_freedom`` and ``p_value``, which are null, 0 and null without two groups to compare.
    """
    counts_df = subjects.groupBy(test_col, group_col, time_col).agg(
        F.count("*").alias("leaving"), F.count_if(event_col).alias("deaths")
    )
    results = []
    for test_name, test_counts in counts_df.toArrow().to_pandas().groupby(test_col):
        pivoted = test_counts.pivot(
            index=time_col, columns=group_col, values=["leaving", "deaths"]
        ).fillna(0)
        exits = pivoted["leaving"].to_numpy(float)
        deaths = pivoted["deaths"].to_numpy(float)
        results.append((test_name, *_joint_test(exits, deaths)))
    schema = f"{test_col} string, joint_chi_square double, degrees_of_freedom int, p_value double"
    return create_local_df(subjects.sparkSession, results, schema)
