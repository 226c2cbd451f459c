"""Reference SQL, in DuckDB's dialect, defining each job's expected output. Tests compare each job with its query."""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str, package: str = "rollbook") -> str:
    """Load the query in the package's ``<name>.sql``, e.g. ``reports/progress_report``.

    Placeholders such as ``${plans/user_places}`` expand to the contents of that SQL file in ``rollbook``.
    """
    sql = files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: load_sql(match[1]), sql)
