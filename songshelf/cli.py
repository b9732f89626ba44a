"""Command-line interface: a subcommand per job with an option per parameter, plus ``query`` for named queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from songshelf.jobs import (
    authorities,
    curation,
    edits,
    exports,
    loading,
    replies,
    runs,
    searches,
    sheets,
    storage,
    streams,
)
from songshelf.plans.registry import QUERIES, collect_public_functions
from songshelf.session import build_session
from songshelf.site import Site
from songshelf.sources.outputs import publishing
from songshelf.sources.sheets import SINGLE_FILE_CONF_KEY

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Site: {"type": lambda text: Site(**json.loads(text)), "metavar": "JSON"},
}


def query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a named query on the Parquet tables in the ``data`` directory and write the result to ``<name>.csv``."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    with publishing(spark, output) as out:
        out.sheet(f"{name}.csv", QUERIES[name](spark, data))


JOBS = collect_public_functions(
    sheets,
    authorities,
    loading,
    runs,
    replies,
    exports,
    storage,
    searches,
    edits,
    curation,
    streams,
)
JOBS["query"] = query


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "songshelf"
) -> argparse.ArgumentParser:
    """Build a parser with subcommands, options and help text derived from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job from files to files."
    )
    parser.add_argument(
        "--one-file",
        action="store_true",
        help="write each sheet as one CSV file, not a folder",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name.replace("_", "-"), help=doc.splitlines()[0], description=doc
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "songshelf",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = options.pop("job")
    spark_conf = {SINGLE_FILE_CONF_KEY: "true"} if options.pop("one_file") else {}
    job(build_session(f"songshelf {job.__name__}", spark_conf), **options)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    _, *params = inspect.signature(job).parameters.values()
    for param in params:
        default_kwargs = (
            {"required": True}
            if param.default is param.empty
            else {"default": param.default}
        )
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {})
        subparser.add_argument(
            "--" + param.name.replace("_", "-"), **default_kwargs, **type_kwargs
        )
