"""DuckDB reference SQL that defines each query's expected result independently of Spark.

``NAME.sql`` is in the ``sql`` folder of the package that implements the query NAME. A statement
can include another as a subquery with the ``{{NAME}}`` placeholder.
"""

import re
from pathlib import Path


def load_sql() -> dict[str, str]:
    """Load all SQL statements, keyed by name, with subquery placeholders expanded."""
    paths_by_name = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

    def render_sql(name: str) -> str:
        template = paths_by_name[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
        )

    return {name: render_sql(name) for name in paths_by_name}
