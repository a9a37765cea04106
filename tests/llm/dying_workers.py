"""Runs corpus jobs in a session where the worker of every task dies during its first attempt.

Arguments: the corpus folder, and a folder for the results and for one file per death.
"""

import os
import sys
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from cohortline.concurrency import run_for_each_key
from cohortline.llm import jobs
from tests.conftest import FAST_STARTUP_JVM_OPTIONS

JOBS = (
    jobs.near_duplicate_classes,
    jobs.texts_without_repeats,
    jobs.contamination_flags,
    jobs.packed_pieces,
    jobs.tiered_pieces,
    jobs.token_alignments,
)


def inject_worker_failures(deaths: Path) -> None:
    def unless_first_attempt(result):
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (deaths / str(task.taskAttemptId())).touch()
            os._exit(1)
        return result

    def dying_udf(compute, kind, udf=F.arrow_udf):
        return udf(lambda *columns: unless_first_attempt(compute(*columns)), kind)

    def dying_map(rows, compute, schema, apply=DataFrame.mapInArrow):
        return apply(
            rows, lambda batches: map(unless_first_attempt, compute(batches)), schema
        )

    def dying_apply(groups, compute, schema, apply=GroupedData.applyInArrow):
        return apply(groups, lambda group: unless_first_attempt(compute(group)), schema)

    deaths.mkdir()
    F.arrow_udf, DataFrame.mapInArrow, GroupedData.applyInArrow = (
        dying_udf,
        dying_map,
        dying_apply,
    )


def main(corpus_dir: str, output_dir: str) -> None:
    spark = (
        SparkSession.builder.master("local[*,3]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    inject_worker_failures(Path(output_dir, "deaths"))

    def write(job):
        job(spark, corpus_dir).write.parquet(f"{output_dir}/{job.__name__}")

    run_for_each_key(spark, JOBS, write)


if __name__ == "__main__":
    main(*sys.argv[1:])
