"""A Markov chain over MiToS stages and death, with one step per visit."""

import numpy as np
from numpy.linalg import matrix_power
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.rows import create_local_df
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.timeline import patient_history_window

STATES = ("0", "1", "2", "3", "4", "dead")


def _transition_probabilities(transitions: DataFrame) -> np.ndarray:
    """Estimate the transition matrix by row-normalising the transition counts.

    At most 30 rows are collected. A state with no outgoing transitions is treated as absorbing.
    """
    counts = np.zeros((len(STATES), len(STATES)))
    for origin, target, n_transitions in (
        transitions.groupBy("origin", "target").count().collect()
    ):
        counts[origin, target] = n_transitions
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def stage_forecast(
    spark: SparkSession,
    snapshot_dir: str,
    *,
    period: Period = DEFAULT_PERIOD,
    steps: int = 12
) -> DataFrame:
    """Forecast the probability of each MiToS stage and of death over the next ``steps`` visits.

    Transitions are estimated from consecutive staged days of registered patients. Patients who died
    contribute one extra transition, from their last stage to death.
    """
    registry = Registry(spark, snapshot_dir, period)
    stages = registry.daily_scores.where(F.isnotnull("mitos")).select(
        "pid",
        F.col("mitos").alias("origin"),
        F.lead("mitos").over(patient_history_window()).alias("next_stage"),
    )
    target = F.coalesce("next_stage", F.when(F.col("died"), STATES.index("dead")))
    transitions = stages.join(registry.patient_summary, "pid").withColumn(
        "target", target
    )
    transition_matrix = _transition_probabilities(
        transitions.where(F.isnotnull("target"))
    )
    return create_local_df(
        spark,
        (
            (n_steps, STATES[origin], STATES[target], probability)
            for n_steps in range(1, steps + 1)
            for (origin, target), probability in np.ndenumerate(
                matrix_power(transition_matrix, n_steps)
            )
        ),
        "n_steps int, from_state string, to_state string, probability double",
    )
