"""A join for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are spread over.
PARTS = 16


def _part(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), F.lit(PARTS)).cast("int")


def parts_of(rows: DataFrame) -> Column:
    """Aggregate that notes, as bits, which parts the rows of a group fall into; ``spread_join`` needs it."""
    bits = F.element_at(F.array(*[F.lit(1 << i) for i in range(PARTS)]), _part(rows.columns) + 1)
    return F.bit_or(bits).alias("_parts")


def spread_join(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which the rows of one key of ``big`` go to up to PARTS tasks.

    ``small`` has one short row per key, aggregated from ``big`` with
    ``parts_of(big)`` among its columns. It is copied only to the parts that hold
    rows of its key, so never to more rows than ``big`` has. Unlike adaptive skew
    handling, this also works where the small side is an aggregate.
    """
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit("_parts", i) == 1)
    right = small.withColumn("_part", F.explode(held)).drop("_parts")
    return big.withColumn("_part", _part(big.columns)).join(right, [*keys, "_part"]).drop("_part")
