"""Referential checks of a daily snapshot, to run before the analytics are rebuilt."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that hold the ``id`` of a row of another table: table, column, that other table.
LINKS = (
    ("pseudonym_dim", "user_id", "user_dim"),
    ("enrollment_dim", "user_id", "user_dim"),
    ("submission_dim", "user_id", "user_dim"),
    ("requests", "user_id", "user_dim"),
    ("enrollment_dim", "course_id", "course_dim"),
    ("assignment_dim", "course_id", "course_dim"),
    ("requests", "course_id", "course_dim"),
    ("course_score_fact", "enrollment_id", "enrollment_dim"),
    ("submission_dim", "assignment_id", "assignment_dim"),
    ("assignment_override_dim", "assignment_id", "assignment_dim"),
    ("submission_fact", "submission_id", "submission_dim"),
    ("assignment_override_user_rollup_fact", "assignment_override_id", "assignment_override_dim"),
)
LINKED_TABLES = tuple(sorted({table for child, _, parent in LINKS for table in (child, parent)}))


def snapshot_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per link of LINKS: all rows of the table, those with a null, and those whose value is no id of the parent.

    Each table is read once and counted per distinct value, so a value that very
    many rows hold meets the parents as one row. Links without faults, and those
    of empty tables, are reported with zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = spark.createDataFrame([(*link, None, 0) for link in LINKS], "table_name string, column_name string, parent_table string, value long, n long")
    for table in sorted({child for child, _, _ in LINKS}):
        own = [(column, parent) for child, column, parent in LINKS if child == table]
        links = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("parent_table"), F.col(c).alias("value")) for c, p in own])
        values = tables[table].select(F.inline(links)).groupBy("column_name", "parent_table", "value").agg(F.count(F.lit(1)).alias("n"))
        counts = counts.unionByName(values.withColumn("table_name", F.lit(table)))
    parents = None
    for parent in sorted({parent for _, _, parent in LINKS}):
        ids = tables[parent].select(F.lit(parent).alias("parent_table"), F.col("id").alias("value")).distinct()
        parents = ids if parents is None else parents.unionByName(ids)
    met = counts.join(parents.withColumn("found", F.lit(True)), ["parent_table", "value"], "left")
    null, found = F.col("value").isNull(), F.col("found").isNotNull()
    return met.groupBy("table_name", "column_name", "parent_table").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(null, F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(null | found, 0).otherwise(F.col("n"))).alias("orphan_count"),
    )


SNAPSHOT_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS row_count,"
    f" count(*) FILTER ({column} IS NULL) AS null_count,"
    f" count(*) FILTER ({column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})) AS orphan_count FROM {child} c"
    for child, column, parent in LINKS
)
