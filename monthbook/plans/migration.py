"""The e-commerce report with both legacy histories repaired, and the transformations that repair them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, nullif, struct, when

from monthbook.functions.cells import cast_cell_sql
from monthbook.functions.fiscal import calendar_year, parse_fiscal_year
from monthbook.functions.labels import month_of_label
from monthbook.operators.joins import join_matching_nulls
from monthbook.operators.lookups import get_unambiguous_partner_types
from monthbook.periods import LEGACY_PERIOD, PERIOD
from monthbook.plans.ecommerce import (
    DASHBOARD_HISTORY,
    ECOMMERCE_FROM_FILES,
    LAYOUT,
    LEGACY_MASTER_FILE,
)
from monthbook.plans.model import Dashboard, History
from monthbook.rules import UNMAPPED
from monthbook.session import materialize
from monthbook.sources.inputs import Inputs
from monthbook.sources.lines import LINEAGE_COLUMNS

# Row copies are exploded in chunks of this size to avoid building one huge array for a heavily duplicated row.
_COPIES_PER_CHUNK = 10_000


def with_period_from_label(rows: DataFrame) -> DataFrame:
    """Derive the period from the fiscal year and month label, falling back to ``LEGACY_PERIOD`` if unparseable."""
    period = parse_fiscal_year("fiscal_year") * 100 + month_of_label("month_label")
    return rows.withColumn(PERIOD, coalesce(period, lit(LEGACY_PERIOD)))


def backfill_partner_types(rows: DataFrame, partner_map: DataFrame) -> DataFrame:
    """Backfill missing partner types from unambiguous mappings, keeping the original in ``old_partner_type``."""
    old_type = col("old_partner_type")
    return (
        rows.withColumnRenamed("partner_type", "old_partner_type")
        .transform(
            join_matching_nulls,
            get_unambiguous_partner_types(partner_map, "present_type"),
            ["partner"],
            "left",
        )
        .withColumn(
            "partner_type",
            coalesce(nullif(old_type, lit(UNMAPPED)), "present_type", old_type),
        )
        .withColumn("changed", ~old_type.eqNullSafe(col("partner_type")))
    )


def with_true_calendar_year(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Recompute the calendar year where the fiscal year and month are valid, keeping the original in ``old_year``."""
    month = col("fiscal_month")
    period = when(month.between(1, 12), parse_fiscal_year("fiscal_year") * 100 + month)
    return (
        rows.withColumnRenamed("calander_year", "old_year")
        .withColumn("fiscal_month", expr(cast_cell_sql("month_num", "int")))
        .withColumn("calander_year", coalesce(calendar_year(period), "old_year"))
    )


def compute_master_repairs(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the distinct legacy master rows with backfilled partner types, ``copies`` and ``kept_copies``.

    Each row keeps the lineage of its first occurrence. If every row in a month occurs at least n times, the month is
    assumed to have been loaded n times, and ``kept_copies`` is ``copies`` divided by n, rounded up.
    """
    grouped = with_period_from_label(rows).groupBy(PERIOD, *LAYOUT.names)
    distinct_rows = materialize(
        grouped.agg(
            count("*").alias("copies"), F.min(struct(*LINEAGE_COLUMNS)).alias("origin")
        )
    )
    load_counts = materialize(
        distinct_rows.groupBy(PERIOD).agg(F.min("copies").alias("loads"))
    )
    copy_counts = distinct_rows.join(load_counts, PERIOD).selectExpr(
        "*", "origin.*", "(copies + loads - 1) DIV loads AS kept_copies"
    )
    return backfill_partner_types(copy_counts, inputs["partner_map"])


def repaired_master(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return (
        compute_master_repairs(rows, inputs)
        .withColumn(
            "done", expr(f"explode(sequence(0, kept_copies - 1, {_COPIES_PER_CHUNK}))")
        )
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(1, least(kept_copies - done, {_COPIES_PER_CHUNK})))"
            ),
        )
        .select(lit(LEGACY_PERIOD).alias(PERIOD), *LINEAGE_COLUMNS, *LAYOUT.names)
    )


ECOMMERCE_MIGRATED = replace(
    ECOMMERCE_FROM_FILES,
    history=History(
        "ecommerce_migrated", LAYOUT, LEGACY_MASTER_FILE, clean_old=repaired_master
    ),
    dashboard=Dashboard(
        replace(
            DASHBOARD_HISTORY,
            name="ecommerce_migrated_bi",
            clean_old=with_true_calendar_year,
        )
    ),
)
