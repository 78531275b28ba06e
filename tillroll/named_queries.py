"""Discovery of named queries: functions that take ``(spark, lake_dir)`` in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from importlib import import_module
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "reports",
    "quality",
    "monitoring",
    "streaming",
    "sketches",
    "models",
)

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for package in PACKAGES
        for name, function in inspect.getmembers(
            import_module(f"tillroll.{package}.queries"), inspect.isfunction
        )
        if not name.startswith("_")
        and "lake_dir" in inspect.signature(function).parameters
    }


def get_default_parameters(query: Query) -> dict[str, object]:
    return dict(query.__kwdefaults__ or {})


def parse_parameters(
    query: Query, raw_parameters: Mapping[str, str]
) -> dict[str, object]:
    """Convert string parameters to the types declared in the query's type hints."""
    defaults = get_default_parameters(query)
    type_hints = get_type_hints(query)
    parameters = {}
    for name, raw_value in raw_parameters.items():
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes {sorted(defaults)}"
            )
        param_type, *_ = get_args(type_hints[name]) or [type_hints[name]]
        parameters[name] = {date: date.fromisoformat, bool: _parse_flag}.get(
            param_type, param_type
        )(raw_value)
    return parameters


def _parse_flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text} is neither true nor false")
    return text.lower() == "true"
