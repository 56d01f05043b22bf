"""Discovery and parameter parsing for the built-in jobs."""

import inspect
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from airtally.plans import (
    fact_audits,
    feed_audits,
    feeds,
    insights,
    intake,
    loads,
    reports,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package that takes `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            feed_audits,
            intake,
            loads,
            reports,
            fact_audits,
            insights,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_default_parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the default values of a job's parameters other than `(spark, data_dir)`."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def parse_parameters(
    job: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> dict[str, object]:
    """Parse string parameters into the types of the job's defaults. Timestamps without an offset are treated as UTC."""
    defaults = get_default_parameters(job)
    if unknown_params := sorted(raw_params.keys() - defaults.keys()):
        raise ValueError(f"{job.__name__} has no parameter {unknown_params[0]!r}")
    return {
        name: _parse_parameter(defaults[name], raw_value)
        for name, raw_value in raw_params.items()
    }


def _parse_parameter(default: object, raw_value: str) -> object:
    match default:
        case datetime():
            timestamp = datetime.fromisoformat(raw_value)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        case date():
            return date.fromisoformat(raw_value)
        case int():
            return int(raw_value)
        case tuple():
            return tuple(
                _parse_parameter(default[0], item) for item in raw_value.split(",")
            )
    return raw_value
