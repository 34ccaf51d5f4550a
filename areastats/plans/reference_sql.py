"""Reference SQL for the catalogue, written for DuckDB over the raw feeds.

Each statement states what one job returns in plain SQL, independent of the
Spark plans, so tests can compare the two on the same feeds.  The files in
``sql/`` hold one final SELECT each; ``cleaned_feeds.sql`` holds the shared
cleaning steps as common table expressions placed in front of every one.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result is, by definition, another job's result.
SAME_AS = {
    "csv_export": "population_by_sex",
    "write_clustered": "ingest_population_by_age",
    "sql_over_views": "population_age_band",
    "cases_stream_district_day": "cases_by_district_day",
    "deaths_stream_area_week": "deaths_by_area_week",
}

PRELUDE = "cleaned_feeds"


def _read(name: str) -> str:
    return resources.files("areastats.plans").joinpath("sql", f"{name}.sql").read_text()


def with_cleaned_feeds(body: str) -> str:
    """A DuckDB statement of which ``body`` is the end: the shared cleaning steps come first."""
    return f"WITH\n{_read(PRELUDE)}\n{body}"


def statement(name: str) -> str:
    """The full DuckDB statement for one job: shared cleaning steps, then its SELECT."""
    return with_cleaned_feeds(_read(SAME_AS.get(name, name)))


def statement_names() -> list[str]:
    folder = resources.files("areastats.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted([n for n in names if n != PRELUDE] + list(SAME_AS))


def reference_sql() -> dict[str, str]:
    """Every job with a reference statement, by name."""
    return {name: statement(name) for name in statement_names()}
