"""The analyses. Each module holds lazy DataFrame -> DataFrame functions, a
`run_<name>(spark, root)` runner per analysis that reads the tables under
`root`, and, in `sql/<name>.sql`, a plain SQL statement of the same result
over tables registered under their own names, used to check the Spark plan.
"""

from __future__ import annotations

import importlib.resources as _files
import re


def reference_sql(name: str) -> str:
    """The SQL statement stating what analysis `name` returns. Where it builds on
    another analysis, `{name of that one}` stands for its statement."""
    text = _files.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda m: reference_sql(m[1]), text)


def reference_sql_names() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    folder = _files.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
