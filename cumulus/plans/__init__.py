"""End-to-end jobs.  Each public function takes ``(spark, data_dir)`` -- the folder
holding one Parquet dataset per raw table -- and returns the job's result as a
DataFrame.  Jobs that keep state between steps write it under the folder named
by ``spark.checkpoint.dir``."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """DuckDB SQL stating what each job returns, keyed by job name, for tests against the raw tables."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
