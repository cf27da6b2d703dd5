"""Job definitions, with one package per business domain. Each module has up to three layers:

- transforms and views, which take and return DataFrames;
- `run_<job>(spark, <sources>, ...)`, which reads its sources and keeps an output up to date;
- `<job>(spark, data_dir)`, which replays a captured dataset and returns the final result.

Where a result can be expressed in plain SQL, `sql/<job>.sql` in the same package contains the
equivalent DuckDB query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from pathlib import Path


def get_entry_points() -> dict[str, Callable]:
    """Return all `run_<job>` functions, keyed by job name."""
    return {
        function.__name__.removeprefix("run_"): function
        for function in _iter_job_functions()
        if function.__name__.startswith("run_")
    }


def get_replays() -> dict[str, Callable]:
    """Return all dataset replay functions, keyed by name."""
    return {
        function.__name__: function
        for function in _iter_job_functions()
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_sql_specifications() -> dict[str, str]:
    """Return the reference SQL query for each replay that has one, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _iter_job_functions() -> Iterator[Callable]:
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                yield function
