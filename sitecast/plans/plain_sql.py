"""Reference DuckDB SQL defining each query's expected result. Not optimised for performance."""

from functools import cache
from importlib.resources import files
from string import Template


def plain_sql(name: str) -> str:
    """Return the SQL in ``<name>.sql``, recursively inlining ``other.sql`` as a subquery for each ``$other``."""
    template = Template(_load_statements()[name])
    return template.substitute(
        {
            dependency: f"(\n{plain_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    subdirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for subdir in subdirs
        for entry in subdir.iterdir()
        if entry.name.endswith(".sql")
    }
