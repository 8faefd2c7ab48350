"""DuckDB SQL equivalents of the jobs, used to verify their results independently on small data.

Each query is stored in a ``sql`` folder next to the job's code. A header line of the form
``-- uses: a, b`` makes the queries ``a`` and ``b`` available to it as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_USES = "-- uses:"
_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def names() -> list[str]:
    return sorted(_FILES)


def load(name: str) -> str:
    """Load the named query with all of its dependencies expanded."""
    return expand_dependencies(_FILES[name].read_text(encoding="utf-8"))


def expand_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        header = sql.partition("\n")[0]
        if header.startswith(_USES):
            for name in map(str.strip, header.removeprefix(_USES).split(",")):
                body = _FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies.setdefault(name, body)

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
