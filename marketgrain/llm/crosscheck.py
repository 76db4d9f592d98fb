"""DuckDB reference SQL for two of the corpus queries, run against views named after the tables."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_duplicates.sql").read_text(encoding="utf-8")
NEAREST_EMBEDDINGS_SQL = (_SQL_DIR / "nearest_embeddings.sql").read_text(
    encoding="utf-8"
)
