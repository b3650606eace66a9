"""Run an inkmill job. Use `inkmill <job> --help` to see its description and options."""

import argparse
import dataclasses
import inspect
import json
import logging
import time
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from inkmill.jobs import all_jobs
from inkmill.session import build_session

log = logging.getLogger(__name__)


def _argparse_options(annotation: typing.Any) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    if dataclasses.is_dataclass(annotation):
        field_names = ", ".join(field.name for field in dataclasses.fields(annotation))
        return {
            "type": lambda text: annotation(**json.loads(text)),
            "help": f"a JSON object with any of: {field_names}",
        }
    if typing.get_origin(annotation) is Sequence:
        return {
            "nargs": "*",
            "type": typing.get_args(annotation)[0],
            "help": "default: %(default)s",
        }
    if isinstance(annotation, types.UnionType):
        return {"type": typing.get_args(annotation)[0]}
    return {"type": annotation, "help": "default: %(default)s"}


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        has_default = parameter.default is not parameter.empty
        overrides = (
            {"default": parameter.default}
            if has_default
            else {"required": True, "help": None}
        )
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            **(_argparse_options(parameter.annotation) | overrides),
        )
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print without --output (default: %(default)s)",
    )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter. Defaults to the registered jobs."""
    parser = argparse.ArgumentParser(prog="inkmill", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in (jobs or all_jobs()).items():
        _add_job_parser(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job specified on the command line."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("inkmill").setLevel(logging.INFO)

    spark = build_session()
    start_time = time.monotonic()
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows)
    log.info(
        "%s took %.1f s in %s",
        job.__name__,
        time.monotonic() - start_time,
        spark.sparkContext.applicationId,
    )
