"""Reference SQL definitions of the jobs, used to validate their output with DuckDB on small tables.

Each ``<job>.sql`` is stored next to the job's code and builds on the typed views in ``typed_sources.sql``. The
queries express the result as directly as possible and share no logic with the Spark implementation.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_typed_views(query: str) -> str:
    """Prepend the typed view definitions, so the query depends only on views named after the source tables."""
    views_sql = (_PACKAGE_DIR / "typed_sources.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load the reference SQL for every job that has one, keyed by job name."""
    paths = sorted(_PACKAGE_DIR.glob("*/**/*.sql"))
    return {
        path.stem: with_typed_views(path.read_text(encoding="utf-8")) for path in paths
    }
