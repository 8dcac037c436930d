"""End-to-end jobs that chain the operators and write their tables.

``sql/`` holds reference SQL (DuckDB, over the input tables) for what each job returns.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
