"""Build literals in bulk as SQL. With one Column per value, planning long lists dominates runtime on small inputs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """Return SQL for a string literal, hex-encoded so that nothing is parsed as a quote, escape or variable."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_array(values: Iterable[str]) -> Column:
    """Return a literal array of strings."""
    return F.expr(f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)")
