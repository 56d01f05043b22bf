"""Reference SQL implementations of the jobs, used to verify their results with DuckDB on small tables.

Each file under `sql/` holds one SELECT over the input tables and may reference another file as a table, by file
name. The statements favor a literal implementation of each rule over performance and share no code with the jobs.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for sql_dir in (SQL_FOLDER, *extra_dirs)
        for path in sql_dir.rglob("*.sql")
    }


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for the named statement, inlining its dependencies as common table expressions."""
    files = find_statement_files(*extra_dirs)
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[current])
            if table in files
        ]
        pending += [
            table for table in dependencies[current] if table not in sql_by_name
        ]
    ctes = ",\n".join(
        f"{table} AS (\n{sql_by_name[table]})"
        for table in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
