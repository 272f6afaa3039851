"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from playshelf.operators.factorization import MllibSolver, Solver, SweepSolver
from playshelf.operators.least_squares import FitSettings
from playshelf.plans import (
    discovery,
    evaluation,
    extract,
    ingest,
    maintenance,
    preparation,
    quality,
    refit,
    serving,
    steps,
    training,
    trending,
    tuning,
)
from playshelf.session import build_session
from playshelf.streaming import loading, monitoring, pages, retraining

_JOB_MODULES = (
    *(extract, ingest, preparation, quality, tuning, training, refit),
    *(serving, trending, discovery, maintenance, evaluation, steps),
    *(loading, pages, monitoring, retraining),
)
_SOLVERS = {"sweeps": SweepSolver, "mllib": MllibSolver}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function defined in `modules` whose first parameter is `spark`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playshelf", description="Run one job and show the start of its result."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("save_to")
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(25, truncate=40)


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": parameter.default,
            "help": _format_default(parameter.default),
        }
    param_type = parameter.annotation
    if typing.get_origin(param_type) is Sequence:
        kwargs["nargs"], param_type = "+", typing.get_args(param_type)[0]
    elif isinstance(param_type, UnionType) and param_type != Solver:
        param_type = typing.get_args(param_type)[0]
    parsers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        tuple[str, str]: _key_value,
        Solver: _solver,
    }
    return {
        **kwargs,
        "type": {**parsers, FitSettings: _settings}.get(param_type, param_type),
    }


def _format_default(default) -> str:
    if default in (None, ()):
        return "optional"
    solver_names = {solver: name for name, solver in _SOLVERS.items()}
    values = (
        default if isinstance(default, tuple) else [solver_names.get(default, default)]
    )
    return f"default: {' '.join(map(str, values))}"


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _settings(text: str) -> FitSettings:
    """Parse overrides such as 'rank=8,alpha=10' into `FitSettings`. Omitted fields keep their defaults."""
    field_types = typing.get_type_hints(FitSettings)
    overrides = dict(map(_key_value, text.split(",")))
    if not overrides.keys() <= field_types.keys():
        raise argparse.ArgumentTypeError(
            f"expected settings among: {', '.join(field_types)}"
        )
    return FitSettings(
        **{name: field_types[name](value) for name, value in overrides.items()}
    )


def _solver(name: str) -> Solver:
    if name not in _SOLVERS:
        raise argparse.ArgumentTypeError(f"expected one of: {', '.join(_SOLVERS)}")
    return _SOLVERS[name]
