"""Reference DuckDB SQL that the tests compare the query results against.

The statements favor clarity over performance and read from views named after the five inputs. A
file that depends on others lists them in a `-- uses:` line.
"""

import re
from importlib import resources


def statement(name: str) -> str:
    """Return self-contained SQL for the query `name`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _load_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_steps(name: str) -> dict[str, str]:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    steps: dict[str, str] = {}
    for dependency in uses_match.group(1).split(", ") if uses_match else ():
        steps |= _load_steps(dependency)
    return steps | {name: sql}
