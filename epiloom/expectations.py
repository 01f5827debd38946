"""Reference DuckDB SQL queries that the tests use to verify each job's output.

A job's query lives in `expected/<job>.sql` next to its module. It reads the raw feeds by name, may
reference the shared relations in this package's `expected` directory, and may call
`fingerprint(text)`, which the caller must register.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from epiloom.functions.places import STATE_NAMES


def build_expected_sql(job: Callable) -> str | None:
    """Return a job's reference query with its CTEs, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name("expected") / f"{job.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    dependencies = _resolve_relation_dependencies(statement, _load_shared_relations())
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _load_shared_relations() -> dict[str, str]:
    sql_files = sorted(Path(__file__).with_name("expected").glob("*.sql"))
    state_values = ", ".join(
        f"('{code}', '{name}')" for code, name in STATE_NAMES.items()
    )
    return {
        "postal_names": f"SELECT * FROM (VALUES {state_values}) AS names (postal_code, state_name)\n",
        **{path.stem: path.read_text(encoding="utf-8") for path in sql_files},
    }


def _resolve_relation_dependencies(
    statement: str, relations: dict[str, str]
) -> dict[str, str]:
    """Return the relations a statement transitively depends on, in topological order."""
    dependencies = {}
    for name, query in relations.items():
        if re.search(rf"\b{name}\b", statement):
            dependencies |= _resolve_relation_dependencies(query, relations) | {
                name: query
            }
    return dependencies
