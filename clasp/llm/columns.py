"""Names of result columns that the input may hold already."""

from __future__ import annotations

from pyspark.sql import DataFrame


def refuse_clashes(docs: DataFrame, made: list[str], replaced: str | None = None) -> None:
    """Fail if ``docs`` has a column named as one of ``made``, ignoring case; ``replaced`` is a column that goes."""
    clash = {name.lower() for name in made} & {c.lower() for c in docs.columns if c != replaced}
    if clash:
        raise ValueError(f"input columns {sorted(clash)} would be overwritten; rename them first")
