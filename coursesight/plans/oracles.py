"""DuckDB statements of what some jobs return, kept beside the jobs as ``.sql`` files.

Each file ``<job>.sql`` beside the jobs reads the raw tables as views named
after them and returns the job's rows.  ``{other}`` in a statement stands for the
rows of another file's.  The test suite runs the job on Spark and the statement on
DuckDB and compares the two.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
PARTS = {"course_topics", "english_stop_words"}  # statements that only others use


def oracle_queries() -> dict[str, str]:
    files = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}

    def whole(statement: str) -> str:
        return re.sub(r"\{([a-z_]+)\}", lambda m: f"({whole(files[m[1]])})" if m[1] in files else m[0], statement)

    return {job: whole(statement) for job, statement in files.items() if job not in PARTS}
