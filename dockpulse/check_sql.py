"""Reference DuckDB SQL that the tests use to validate Spark query results.

Each SQL file is in the ``sql`` directory next to its query. A first line such as ``-- uses: readings`` declares
dependencies on other SQL files, which are included as CTEs with those names.
"""

from functools import cache
from pathlib import Path

_USES = "-- uses:"


def exists(name: str) -> bool:
    """Return whether a reference SQL file with this name exists."""
    return name in _find_sql_files()


def build_query(name: str) -> str:
    """Build a single query over the input tables, with the named statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_find_sql_files()[cte].read_text(encoding='utf-8')})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _find_sql_files()[name].read_text(encoding="utf-8").partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES).replace(",", " ").split()
        if first_line.startswith(_USES)
        else []
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
