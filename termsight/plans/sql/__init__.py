"""Reference queries that define each job's expected output in plain DuckDB SQL over the input tables.

The queries favour readability over performance. They document the jobs, and the tests compare
every job with its reference query. A query can select from another by its file name, or
inline it as ``${name}`` to run it on different inputs.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies included as common table expressions (CTEs)."""
    ctes = _resolve_ctes(name, names())
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_ctes(name: str, query_names: set[str]) -> dict[str, str]:
    body = files(__name__).joinpath(f"{name}.sql").read_text()
    ctes = {}
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", body):
        if source in query_names and source not in ctes:
            ctes |= _resolve_ctes(source, query_names)
    return ctes | {
        name: re.sub(r"\$\{(\w+)}", lambda match: build_query(match[1]), body)
    }
