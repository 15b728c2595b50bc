"""Reference SQL implementations of the queries.

Each package keeps them in its ``sql`` directory. They run on DuckDB against views named after
the input tables. They serve as an independent test oracle and are not designed to scale.
"""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Return the contents of ``martforge/<package>/sql/<name>.sql``."""
    return (files(f"martforge.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
