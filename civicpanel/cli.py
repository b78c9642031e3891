"""Run a job from the command line: ``python -m civicpanel JOB SOURCE_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from civicpanel.plans import (
    charts,
    cleaning,
    deliveries,
    diagnostics,
    extraction,
    features,
    landing,
    panels,
    quality,
    releases,
    series,
    service,
    stages,
    training,
    validation,
    variants,
    volumes,
)
from civicpanel.session import build_session
from civicpanel.sources.tables import scratch_space
from civicpanel.streaming import jobs

# Listed in pipeline order.
_MODULES = (
    stages,
    extraction,
    landing,
    cleaning,
    quality,
    deliveries,
    panels,
    features,
    training,
    validation,
    variants,
    charts,
    diagnostics,
    releases,
    series,
    volumes,
    service,
    jobs,
)
Job = Callable[..., DataFrame]
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def _build_parser(
    jobs_by_name: Mapping[str, Job], prog: str, prog_description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter that has a default."""
    parser = argparse.ArgumentParser(prog=prog, description=prog_description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source_dir", help="folder of the input tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                arg_type = str if parameter.default is None else type(parameter.default)
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print; default: 20",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Job] = JOBS,
    prog: str = "civicpanel",
    description: str = "Relate service requests to arrests.",
) -> None:
    """Run the named job, then save or print its result."""
    options = vars(_build_parser(commands, prog, description).parse_args(argv))
    job = commands[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("civicpanel").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=False)
