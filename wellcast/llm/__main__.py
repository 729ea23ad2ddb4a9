"""Run a corpus job and write its result, or convert a directory of ARC files to WARC."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wellcast.jobs import discover_jobs
from wellcast.llm import jobs
from wellcast.llm.arc_to_warc import convert_arc_to_warc
from wellcast.session import build_session
from wellcast.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wellcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in [*discover_jobs(jobs).values(), convert_arc_to_warc]:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("`", "")
        )
        job_parser.add_argument("--input", required=True, help="the folder to read")
        job_parser.add_argument(
            "--output", required=True, help="the folder to write to"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = build_session()
    paths = (
        [options.input, options.output]
        if options.job is convert_arc_to_warc
        else [options.input]
    )
    Outputs(spark, options.output).table("result").replace(
        options.job(spark, *paths)
    ).show()


if __name__ == "__main__":
    main()
