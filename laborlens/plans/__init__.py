"""End-to-end jobs.

Each job takes a SparkSession and the folder holding its input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that also write
tables or text files put them under the shared ``spark.checkpoint.dir``
unless the caller names an output path.  Reference SQL for a job, where its
result can be stated in SQL, sits beside it as ``<job>.sql`` and is used by
the test suite as an independent check (run with DuckDB over the same tables).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text of a job, or None when it has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
