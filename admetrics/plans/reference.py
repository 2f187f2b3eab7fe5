"""Reference SQL kept beside the jobs, one statement per query it can state.

Statements are the `<QUERY>_SQL` constants of `reference_sql` and any
`<query>.sql` file in this folder; each runs over the landed tables
registered as views under their table names. Tests run them with DuckDB and
compare them with the jobs.
"""

from __future__ import annotations

from pathlib import Path

from admetrics.plans import reference_sql as _sql

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every query with reference SQL."""
    out = {name[:-4].lower(): value for name, value in vars(_sql).items()
           if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)}
    out.update({p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))})
    return out
