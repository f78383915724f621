"""Run a job by name, with optional command-line overrides for its model settings."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from tasteloom.plans import (
    batch_runs,
    deliveries,
    embeddings,
    factor_checks,
    factorization,
    features,
    profiles,
    ranking,
    recommendations,
    serving,
    snapshots,
    training_data,
    upserts,
)
from tasteloom.session import build_session
from tasteloom.sources.store import Folder
from tasteloom.streaming import plays, ratings

JOB_MODULES = (
    batch_runs,
    deliveries,
    profiles,
    features,
    snapshots,
    training_data,
    factorization,
    recommendations,
    factor_checks,
    embeddings,
    ranking,
    serving,
    upserts,
    plays,
    ratings,
)


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions defined in ``modules`` with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__annotations__["return"] == "DataFrame"
    }


def override_setting(settings: object, path: Sequence[str], raw_value: str) -> object:
    """Return a copy of nested mappings and dataclasses with the value at ``path`` parsed from ``raw_value``."""
    if not path:
        return raw_value if isinstance(settings, str) else json.loads(raw_value)
    name, *rest = path
    if isinstance(settings, Mapping) and name in settings:
        return {**settings, name: override_setting(settings[name], rest, raw_value)}
    if is_dataclass(settings) and name in {field.name for field in fields(settings)}:
        return replace(
            settings,
            **{name: override_setting(getattr(settings, name), rest, raw_value)},
        )
    raise ValueError(f"there is no setting {name!r} in {settings}")


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    available_jobs = jobs(modules)
    job_summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in available_jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="tasteloom",
        description="Run a job and write its rows to OUTPUT/result. The same OUTPUT continues a stopped run.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="JOB")
    parser.add_argument(
        "input",
        metavar="INPUT",
        help="the folder of the input tables or delivered files",
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for everything that the job writes"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="e.g. learners.bpr.rank=32",
    )
    options = parser.parse_args(argv)

    job = available_jobs[options.job]
    settings = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    for assignment in options.set:
        name, _, raw_value = assignment.partition("=")
        try:
            settings = override_setting(settings, name.split("."), raw_value)
        except ValueError as error:
            parser.error(f"--set {assignment}: {error}")
    if "output" in settings:
        settings["output"] = options.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tasteloom").setLevel(logging.INFO)
    spark = build_session()
    Folder(spark, options.output).table("result").write(
        job(spark, options.input, **settings)
    ).show(truncate=40)
