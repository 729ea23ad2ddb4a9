"""Command-line interface to list, describe and run jobs, import CSV files, and score with or explain a saved model."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wellcast.jobs import JOBS, TOPICS, get_job_options
from wellcast.plans.ingest.delivery import LAYOUTS, import_csv_files
from wellcast.plans.training.serving import explain_saved_model, score_with_saved_model
from wellcast.schema import KEY
from wellcast.session import build_session
from wellcast.sources.outputs import Outputs
from wellcast.streaming.sinks import DEFAULT_TRIGGER, Pace


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wellcast").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="the folder to write to")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="wellcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does and how it can be tuned"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="JOB")
    describe_parser.set_defaults(command=_describe)

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a job, storing its outputs or its 'result'"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--input", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.add_argument(
        "--save-model",
        action="store_true",
        help="for submissions: keep the fitted model",
    )
    run_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="for streams: the most files taken in at once",
    )
    run_parser.add_argument(
        "--interval",
        help="for streams: keep running and look for files this often, e.g. '1 minute'",
    )
    run_parser.set_defaults(command=_run)

    import_parser = subparsers.add_parser(
        "import-csv",
        parents=[common],
        help="turn CSV files into a folder of input tables",
    )
    for kind in LAYOUTS:
        import_parser.add_argument(
            f"--{kind}", required=True, help=f"path or glob of the {kind} files"
        )
    import_parser.set_defaults(command=_import_csv)

    score_parser = subparsers.add_parser(
        "score", parents=[common], help="score pumps with a saved model"
    )
    score_parser.add_argument(
        "--model", required=True, help="the 'model' folder of an earlier run"
    )
    score_parser.add_argument(
        "--pumps", required=True, help="a Parquet table of raw pump records"
    )
    score_parser.set_defaults(command=_score)

    explain_parser = subparsers.add_parser(
        "explain",
        parents=[common],
        help="store the 'nodes' and 'features' of a saved model",
    )
    explain_parser.add_argument(
        "--model",
        required=True,
        help="the 'model' folder of a tree or forest on coded features",
    )
    explain_parser.add_argument(
        "--judged",
        required=True,
        help="a Parquet table of raw pump records with their status",
    )
    explain_parser.add_argument(
        "--key", default=KEY, help="the column that tells those records apart"
    )
    explain_parser.set_defaults(command=_explain)
    return parser


def _list(_: argparse.Namespace) -> None:
    for topic, jobs in TOPICS.items():
        print(f"{topic}:")
        for name, job in jobs.items():
            print(f"  {name:36} {_get_plain_docstring(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    print(_get_plain_docstring(job), end="\n\n")
    for name, default in get_job_options(job).items():
        print(f"  --set {name}={_format_option_value(default)}")


def _get_plain_docstring(job: Callable) -> str:
    return re.sub(r":func:|`", "", inspect.getdoc(job))


def _format_option_value(value: object) -> str:
    return ",".join(map(str, value)) if isinstance(value, tuple) else str(value)


def _parse_option_value(default: object, text: str) -> object:
    """Convert ``text`` to the type of ``default``. Tuple values are comma-separated."""
    return (
        tuple(map(type(default[0]), text.split(",")))
        if isinstance(default, tuple)
        else type(default)(text)
    )


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``NAME=VALUE`` strings into keyword arguments, converting each value to the type of its default."""
    defaults = get_job_options(job)
    try:
        return {
            name: _parse_option_value(defaults[name], value)
            for name, value in (text.split("=", 1) for text in assignments)
        }
    except (KeyError, ValueError):
        valid_options = ", ".join(
            f"{name}={_format_option_value(default)}"
            for name, default in defaults.items()
        )
        raise SystemExit(
            f"the options of {job.__name__} are: {valid_options or 'none'}"
        ) from None


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    trigger = Pace(options.files_per_batch, options.interval)
    job_kwargs = _parse_job_options(job, options.set)
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = options.output
    if options.save_model:
        job_kwargs["save_model"] = True
    if trigger != DEFAULT_TRIGGER:
        job_kwargs["pace"] = trigger
    if not job_kwargs.keys() <= job_params.keys():
        raise SystemExit(f"some of these options do not apply to {options.job}")

    result_df = job(_create_session(options), options.input, **job_kwargs)
    if "output_dir" in job_params and result_df.inputFiles():
        # The job has already written these rows; a second copy could be as large as the input.
        result_df.show()
    else:
        _write_result(result_df, options.output)


def _import_csv(options: argparse.Namespace) -> None:
    import_csv_files(
        _create_session(options),
        {kind: getattr(options, kind) for kind in LAYOUTS},
        options.output,
    )


def _score(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    _write_result(
        score_with_saved_model(spark, options.model, spark.read.parquet(options.pumps)),
        options.output,
    )


def _explain(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    explanation = explain_saved_model(
        spark, options.model, spark.read.parquet(options.judged), options.key
    )
    for name, df in explanation._asdict().items():
        Outputs(spark, options.output).table(name).replace(df).show()


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )


def _write_result(result_df: DataFrame, output_dir: str) -> None:
    Outputs(result_df.sparkSession, output_dir).table("result").replace(
        result_df
    ).show()
