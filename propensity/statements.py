"""Reference SQL queries, in DuckDB's dialect, for independently validating job output.

Each query is stored in the ``sql`` folder of its job's package and is named after the job. ``@name`` in a
query is a placeholder for the subquery in ``sources/sql/name.sql``.
"""

import re
from collections.abc import Sequence
from importlib.resources import files

_JOB_PACKAGES = ("propensity.plans", "propensity.streaming")


def _expand_subqueries(statement: str) -> str:
    def load_subquery(match: re.Match) -> str:
        return f"(\n{_expand_subqueries((files('propensity.sources') / 'sql' / f'{match[1]}.sql').read_text('utf-8'))})"

    return re.sub(r"@(\w+)", load_subquery, statement)


def get_sql_statements(packages: Sequence[str] = _JOB_PACKAGES) -> dict[str, str]:
    """Return the available reference queries by job name. Input tables must be registered as views of the same name."""
    entries = [
        entry for package in packages for entry in (files(package) / "sql").iterdir()
    ]
    return {
        entry.name.removesuffix(".sql"): _expand_subqueries(entry.read_text("utf-8"))
        for entry in sorted(entries, key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }
