"""The command line: ``python -m riskframe JOB SOURCE [--destination FOLDER]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import (
    end_to_end,
    evaluation,
    exploration,
    features,
    ingestion,
    modelling,
    preparation,
    quality,
    saved_models,
    scoring,
    segmentation,
    selection,
    staged,
)
from riskframe.sources.tables import TableFolder
from riskframe.streaming import applications, monitors
from riskframe.streaming.runner import Pace

JOB_MODULES = (
    ingestion,
    exploration,
    features,
    quality,
    selection,
    preparation,
    modelling,
    evaluation,
    scoring,
    segmentation,
    saved_models,
    end_to_end,
    staged,
    applications,
    monitors,
)

# Applied unless already set by the cluster or spark-submit.
SESSION_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size, which codegen can exceed on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``spark`` and ``source``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("source", help="folder of the input tables")
        job_parser.add_argument(
            "--destination", help="folder for the result; scratch space if left out"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        if "pace" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--files-per-batch", type=int, help="most files in one micro-batch"
            )
            job_parser.add_argument(
                "--interval",
                help="keep running, and look for files this often: '1 minute'",
            )
    return parser


def _get_spark_session(job_name: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"riskframe {job_name}").getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    """Run the selected job from ``modules`` and print the first rows of its result."""
    args = _build_parser(modules).parse_args(argv)
    job, job_kwargs = args.job, {}
    spark = spark or _get_spark_session(job.__name__)
    job_params = inspect.signature(job).parameters
    if "destination" in job_params:
        job_kwargs["destination"] = args.destination
    if "pace" in job_params:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.interval)

    result = job(spark, args.source, **job_kwargs)
    if args.destination and "destination" not in job_params:
        result = TableFolder(spark, args.destination).write(job.__name__, result)
    result.show(args.show, truncate=40)
