"""Registry of named queries and warehouse reports, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gridmart.models import queries as models
from gridmart.plans import queries as plans
from gridmart.quality import queries as quality
from gridmart.reports import (
    commercial,
    estimates,
    network,
    reliability,
    renewables,
    service,
    timeline,
)
from gridmart.reports import queries as reports
from gridmart.streaming import queries as streaming


def _public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }


def has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


# Each query takes a SparkSession and a directory of input tables.
QUERIES = _public_functions(plans, quality, reports, streaming, models)

# Each report takes a star schema; some also take the feeder reference table.
REPORTS = {
    name: function
    for module in (
        commercial,
        service,
        reliability,
        timeline,
        network,
        renewables,
        estimates,
    )
    for name, function in _public_functions(module).items()
    if has_parameter(function, "star")
}
