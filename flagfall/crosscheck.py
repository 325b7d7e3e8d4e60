"""Reference DuckDB SQL for each query, used to verify Spark's results independently.

Each ``sql/<name>.sql`` file contains one statement over the tables of an extract. It can include
another file's statement as a subquery with a ``$<name>`` placeholder.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements in the package and ``extra_dirs``, keyed by name, with placeholders expanded."""
    files = (
        file
        for directory in (Path(__file__).parent, *extra_dirs)
        for file in directory.rglob("*.sql")
    )
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8")) for file in files
    }

    def render_sql(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {
                dependency: f"(\n{render_sql(dependency)})"
                for dependency in template.get_identifiers()
            }
        )

    return {name: render_sql(name) for name in templates}
