"""Brute-force DuckDB SQL reference implementations of the exact corpus jobs, used by the tests to verify job output."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()
