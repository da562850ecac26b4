"""Runnable data-quality and snapshot jobs over landed quiz tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.plans.quality import constraint_report
from scoreline.plans.snapshot import table_snapshot as snapshot_plan
from scoreline.sources.tables import QuizTables


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts for key, not-null, foreign-key and length rules."""
    return constraint_report(QuizTables.from_dir(spark, base_dir))


def table_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the five tables as an initial-snapshot change event.

    Landed Parquet is read in parallel splits (one task per row-group range);
    for a live database use ``sources.jdbc.read_in_ranges``.
    """
    return snapshot_plan(QuizTables.from_dir(spark, base_dir))
