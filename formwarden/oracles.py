"""SQL statements of query results, kept beside the operators that compute them.

Each `<query>.sql` file next to an operator module states, in DuckDB SQL over
the deployment's tables registered as views, what that query returns. The
test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """query name -> SQL text, for every .sql file in the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}
