"""Constraint report: the source schema's rules checked over landed tables.

Change capture lands rows before their parents and never enforces keys, so
the rules the relational source declares are reported instead: primary-key
duplicates, nulls in required columns, foreign keys with no parent and text
longer than its column allows. One row per rule and column, zero included.

Foreign keys are checked on distinct child values with their row counts
(a partial aggregate), so a child value that owns a third of the rows is a
single row by the time it meets the parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.sources.tables import QuizTables

# (table, column) rules of the source schema.
PRIMARY_KEYS = [("groups", "groupId"), ("users", "userId"), ("rounds", "roundId"), ("activities", "activityId")]
NOT_NULL = PRIMARY_KEYS + [
    ("users", "groupId"),
    ("activities", "roundId"),
    ("answers", "activityId"),
    ("answers", "userId"),
]
FOREIGN_KEYS = [
    ("users", "groupId", "groups", "groupId"),
    ("activities", "roundId", "rounds", "roundId"),
    ("answers", "activityId", "activities", "activityId"),
    ("answers", "userId", "users", "userId"),
]
MAX_LENGTHS = [
    ("groups", "groupName", 300),
    ("users", "userName", 300),
    ("users", "image", 300),
    ("rounds", "roundName", 300),
    ("answers", "approved", 5),
]
TABLE_PREFIX = "quiz_"


def _row(rule: str, table: str, column: str, violations) -> DataFrame:
    return violations.select(
        F.lit(rule).alias("rule"),
        F.lit(TABLE_PREFIX + table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
    )


def constraint_report(tables: QuizTables) -> DataFrame:
    parts = []
    by_table: dict[str, list] = {}
    for table, column in NOT_NULL:
        by_table.setdefault(table, []).append(("not_null", column, F.col(column).isNull()))
    for table, column, limit in MAX_LENGTHS:
        by_table.setdefault(table, []).append(("length", column, F.char_length(F.col(column)) > limit))
    for table, checks in by_table.items():
        df = getattr(tables, table)
        # One scan and one row of counts per table, unfolded to a row per rule.
        found = [
            F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.count(F.when(cond, 1)).alias("violations"))
            for rule, column, cond in checks
        ]
        rows = df.agg(F.array(*found).alias("found")).select(F.explode("found").alias("r"))
        parts.append(rows.select("r.rule", F.lit(TABLE_PREFIX + table).alias("table_name"), "r.column_name", "r.violations"))
    for table, column in PRIMARY_KEYS:
        df = getattr(tables, table)
        dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
        parts.append(_row("pk", table, column, dup.agg(F.sum("count").alias("v"))))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        values = getattr(tables, child).where(F.col(column).isNotNull()).groupBy(column).count()
        keys = getattr(tables, parent).select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
        orphans = values.join(keys, column, "left_anti")
        parts.append(_row("fk", child, column, orphans.agg(F.sum("count").alias("v"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
