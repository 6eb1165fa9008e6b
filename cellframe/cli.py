"""Run the library's jobs from the command line."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, lit

from cellframe.operators.quality import ErrorMode
from cellframe.plans import catalog
from cellframe.plans.students import with_animal_sound
from cellframe.session import build_session
from cellframe.sources.storage import JobOutput


def main(
    argv: Sequence[str] | None = None, jobs: catalog.JobRegistry | None = None
) -> int:
    """Run a CLI command and return its exit code. ``jobs`` defaults to the built-in registry."""
    args = _build_parser(jobs or catalog.jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cellframe").setLevel(logging.INFO)
    try:
        args.command(args)
    except (PySparkException, ValueError) as error:
        print(f"cellframe: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: catalog.JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellframe", description=__doc__)
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    run_parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output", help="the folder to write to; without it, a few rows are shown"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )

    sounds_parser = subparsers.add_parser(
        "sounds", help="print the sound of each animal"
    )
    sounds_parser.set_defaults(command=_print_sounds)
    sounds_parser.add_argument("words", nargs="+")
    sounds_parser.add_argument(
        "--strict", action="store_true", help="fail on an unknown word"
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in sorted(args.jobs.items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job, params = args.jobs[args.job], dict(args.set)
    supported_params = inspect.getfullargspec(job).kwonlyargs
    if unknown_params := sorted(params.keys() - set(supported_params)):
        raise ValueError(
            f"{args.job} takes {supported_params or 'no parameters'}, not {unknown_params}"
        )
    if args.output and "output_dir" in supported_params:
        params["output_dir"] = args.output

    spark = build_session()
    result_df = job(spark, args.tables, **params)
    if not args.output:
        result_df.show(truncate=60)
    elif not args.job.startswith("stream_"):
        # Streaming jobs write their own output and reuse the same directory across runs.
        JobOutput(spark, args.job, args.output).write("result", result_df)


def _print_sounds(args: argparse.Namespace) -> None:
    words_df = build_session().range(1).select(explode(lit(args.words)).alias("word"))
    for row in with_animal_sound(
        words_df, "word", ErrorMode.FAIL if args.strict else ErrorMode.FLAG
    ).collect():
        print(f"{row.word}: {row.sound or row.error}")
