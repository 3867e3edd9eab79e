"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    chains,
    diagnostics,
    evidence,
    exploration,
    features,
    ingestion,
    labelling,
    lending,
    monitoring,
    preprocessing,
    publishing,
    serving,
    splitting,
    tracking,
    training,
)
from riskloom.session import build_session, scratch_space
from riskloom.sources.outputs import OutputFolder
from riskloom.streaming import scores, transactions

_JOB_MODULES = (
    chains,
    ingestion,
    features,
    labelling,
    exploration,
    diagnostics,
    preprocessing,
    evidence,
    splitting,
    training,
    publishing,
    tracking,
    serving,
    lending,
    monitoring,
    transactions,
    scores,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` whose parameters start with ``spark, data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job. If it takes no ``output_dir``, write its result under the job's name."""
    options = vars(_build_parser(modules).parse_args(argv))
    name, output_dir, rows_to_show = (
        options.pop(key) for key in ("job", "output_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))

    job = discover_jobs(modules)[name]
    with scratch_space(spark):
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, output_dir=output_dir, **options)
        else:
            result = OutputFolder(spark, output_dir)[name].write(job(spark, **options))
        if rows_to_show:
            result.show(rows_to_show)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="folder with the input tables")
    common.add_argument("output_dir", help="folder for the job's tables and models")
    common.add_argument("--master", help="Spark master; leave unset under spark-submit")
    common.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    common.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print result rows"
    )

    parser = argparse.ArgumentParser("riskloom", description="Run a data job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=(
            type(parameter.default)
            if isinstance(parameter.default, int | float)
            else str
        ),
        required=required,
        default=parameter.default,
        help=None if required else "default: %(default)s",
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
