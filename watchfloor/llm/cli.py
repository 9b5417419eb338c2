"""Run one corpus job on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from watchfloor.llm import queries
from watchfloor.session import build_session
from watchfloor.sources.scratch import scratch_scope

JOBS = (
    queries.quality_rules,
    queries.language_id,
    queries.license_scan,
    queries.line_dedup,
    queries.substring_dedup,
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.source_mix,
    queries.byte_bpe,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m watchfloor.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data", help="the folder with the tables, each as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"corpus-{args.job.__name__}")
    with scratch_scope(spark):
        args.job(spark, args.data).write.parquet(args.output)
