"""Look up jobs by name, along with the reference SQL that defines their expected output."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tickloom.plans import (
    charts,
    health,
    liquidity,
    live,
    research,
    services,
    stages,
    upkeep,
)

_SQL_DIR = files("tickloom.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: func
        for module in (
            stages,
            services,
            live,
            upkeep,
            health,
            charts,
            liquidity,
            research,
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Load the DuckDB query in `sql/<name>.sql` with its dependencies inlined."""
    return expand_sql(_read_sql(name))


def expand_sql(query: str) -> str:
    """Prepend the files listed in a query's `-- uses:` line as CTEs.

    Each CTE takes its file's base name. If two files share a base name, the first is used.
    """
    ctes: dict[str, str] = {}

    def collect_dependencies(sql_text: str) -> None:
        for path in " ".join(_USES_PATTERN.findall(sql_text)).split():
            name = path.rpartition("/")[2]
            if name not in ctes:
                body = _read_sql(path)
                collect_dependencies(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _read_sql(path: str) -> str:
    return (_SQL_DIR / f"{path}.sql").read_text(encoding="utf-8")
