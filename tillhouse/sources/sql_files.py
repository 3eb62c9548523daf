"""DuckDB reference SQL for the queries, stored in each package's ``sql`` folder."""

import re
from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and expand its placeholders."""
    return expand_sql(
        (files(f"tillhouse.{package}") / "sql" / f"{name}.sql").read_text("utf-8")
    )


def expand_sql(statement: str) -> str:
    """Replace each ``{{ package.name }}`` placeholder with the referenced SQL as a subquery."""
    return re.sub(
        r"\{\{ (\w+)\.(\w+) \}\}",
        lambda match: f"(\n{load_sql(*match.groups())})",
        statement,
    )
