"""Run a corpus operator on a corpus directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortline.llm import jobs
from cohortline.sources.storage import Location

JOBS = (
    jobs.language_predictions,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.url_verdicts,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_classes,
    jobs.texts_without_repeats,
    jobs.contamination_flags,
    jobs.token_counts,
    jobs.packed_pieces,
    jobs.tiered_pieces,
    jobs.token_alignments,
    jobs.filter_interactions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, failing fast if the output directory already exists."""
    parser = argparse.ArgumentParser(prog="cohortline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring, description=docstring
        )
        subparser.add_argument(
            "corpus_dir", help="folder with the tables, each as NAME.parquet"
        )
        subparser.add_argument("output_dir", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(
        f"cohortline {args.job.__name__}"
    ).getOrCreate()
    if Location(spark, args.output_dir).exists():
        parser.error(f"{args.output_dir} exists already")
    args.job(spark, args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
