"""Keeps a table's own columns apart from those that an operator adds on its way."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keeps_columns(*used: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """For an operator that reads the columns ``used`` of its first argument and returns its rows.

    All other columns get neutral names while it runs, so they may be called anything.
    """

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            names = {c if c in used else f"c{i}": c for i, c in enumerate(docs.columns)}
            rows = operator(docs.select(*[F.col(f"`{old}`").alias(new) for new, old in names.items()]), *args, **kwargs)
            added = [c for c in rows.columns if c not in names]
            return rows.select(*[F.col(new).alias(old) for new, old in names.items()], *added)

        return run

    return wrap
