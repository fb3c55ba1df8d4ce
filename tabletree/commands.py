"""Expose library functions as CLI subcommands, deriving options from signatures and help text from docstrings."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclasses.dataclass(frozen=True)
class CommandLine:
    """A CLI named `program` with one subcommand per entry in `jobs`. `helps` maps option names to help text.

    A parameter whose type is registered in `loaders` is passed as a name or a path. A parameter whose type is one
    of the `settings` dataclasses expands to one option per field.
    """

    program: str
    description: str
    jobs: Mapping[str, Callable[..., Any]]
    helps: Mapping[str, str]
    loaders: Mapping[type, Callable[[SparkSession, str], Any]]
    settings: Sequence[type] = ()

    def parser(self) -> argparse.ArgumentParser:
        """Build an argument parser with one subcommand per job."""
        parser = argparse.ArgumentParser(self.program, description=self.description)
        subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
        for name, job in self.jobs.items():
            doc = inspect.getdoc(job)
            command = subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            )
            for parameter in _get_cli_parameters(job):
                if parameter.annotation in self.settings:
                    for field in dataclasses.fields(parameter.annotation):
                        self._add_option(
                            command,
                            field.name,
                            field.type,
                            getattr(parameter.default, field.name),
                        )
                elif parameter.annotation is not SparkSession:
                    self._add_option(
                        command, parameter.name, parameter.annotation, parameter.default
                    )
            if inspect.signature(job).return_annotation is DataFrame:
                command.add_argument(
                    "--result",
                    help="write the resulting table here as Parquet instead of showing it",
                )
        return parser

    def run(self, argv: Sequence[str] | None = None) -> Any:
        """Run a job and return its result. DataFrames are written or shown; streaming queries are awaited."""
        options = vars(self.parser().parse_args(argv))
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tabletree").setLevel(logging.INFO)
        spark = SparkSession.builder.appName(
            f"{self.program} {options['job']}"
        ).getOrCreate()

        spark.streams.resetTerminated()
        job = self.jobs[options["job"]]
        result = job(
            *[
                self._argument(spark, parameter, options)
                for parameter in _get_cli_parameters(job)
            ]
        )
        match result:
            case StreamingQuery():
                spark.streams.awaitAnyTermination()
            case DataFrame() if options["result"]:
                result.write.parquet(options["result"])
            case DataFrame():
                result.show(truncate=60)
        return result

    def _add_option(
        self, parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
    ) -> None:
        arg_type = _unwrap_optional(arg_type)
        required = default is inspect.Parameter.empty
        if arg_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(arg_type) in (Sequence, tuple):
            kwargs = {"type": get_args(arg_type)[0], "nargs": "+"}
        else:
            kwargs = {"type": str if arg_type in self.loaders else arg_type}
        show_default = not (required or default is None or arg_type in self.loaders)
        text = self.helps.get(name, "") + (
            " (default: %(default)s)" if show_default else ""
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=default,
            help=text,
            **kwargs,
        )

    def _argument(
        self, spark: SparkSession, parameter: inspect.Parameter, options: dict[str, Any]
    ) -> Any:
        arg_type = _unwrap_optional(parameter.annotation)
        if arg_type is SparkSession:
            return spark
        if arg_type in self.settings:
            return arg_type(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(arg_type)
                }
            )
        value = options[parameter.name]
        return (
            self.loaders[arg_type](spark, value)
            if arg_type in self.loaders and isinstance(value, str)
            else value
        )


def _unwrap_optional(hint: Any) -> Any:
    return (
        next(arg for arg in get_args(hint) if arg is not NoneType)
        if isinstance(hint, UnionType)
        else hint
    )


def _get_cli_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    """Return the parameters the CLI supplies. Keyword-only parameters take callables and keep their defaults."""
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is not param.KEYWORD_ONLY
    ]
