"""Credit jobs: cleaning rules, feature blocks, the feature table and score reports."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB statement that states what job ``name`` returns, over views named as the sources."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
