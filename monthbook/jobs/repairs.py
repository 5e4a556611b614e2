"""Idempotent jobs that repair rows in the legacy histories.

The individual repair jobs preview their changes in separate tables. The migration job publishes all repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthbook.concurrency import run_concurrently
from monthbook.jobs.loads import import_master
from monthbook.jobs.publication import Publication
from monthbook.jobs.stored_history import StoredHistory
from monthbook.operators.history import union_all
from monthbook.periods import PERIOD, Months
from monthbook.plans.ecommerce import DASHBOARD_HISTORY, DASHBOARD_LAYOUT
from monthbook.plans.migration import (
    ECOMMERCE_MIGRATED,
    compute_master_repairs,
    backfill_partner_types,
    with_true_calendar_year,
)
from monthbook.plans.model import History
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout, number
from monthbook.sources.lines import LINEAGE_COLUMNS
from monthbook.sources.outputs import Outputs
from monthbook.sources.period_table import periods_in

# The repaired dashboard history also stores the fiscal month used for the repair and the original year.
REPAIRED_DASHBOARD = History(
    "ecommerce_bi_repaired",
    Layout.fixed(*DASHBOARD_LAYOUT.fields, number("fiscal_month"), number("old_year")),
)


def restate_partner_types(store: StoredHistory) -> DataFrame:
    """Write an audit log of each row's old and new partner type, then overwrite only the months with changes."""
    partner_map = store.inputs["partner_map"]
    columns = [
        *LINEAGE_COLUMNS,
        PERIOD,
        "partner",
        "total_revenue",
        "old_partner_type",
        "partner_type",
        "changed",
    ]
    audit_df = backfill_partner_types(store.read(), partner_map).select(*columns)
    audit_df = store.outputs.save(
        audit_df, "audit", store.history.name, "restated_partner_types"
    )
    changed_periods = periods_in(audit_df.filter("changed"))
    if changed_periods:
        restated_df = backfill_partner_types(
            store.read(Months.only(*changed_periods)), partner_map
        )
        store.table.replace_months(store.conform(restated_df))
    return audit_df


def restate_unmapped_partners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the legacy e-commerce history and backfill partner types for newly mapped partners."""
    return restate_partner_types(
        import_master(Inputs(spark, data_dir), Outputs(spark, output_dir))
    )


def repair_old_calendar_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the legacy e-commerce dashboard history with corrected calendar years, for consistency with new months."""
    inputs = Inputs(spark, data_dir)
    legacy_batch = inputs.old_histories.read(
        DASHBOARD_HISTORY.old_file, DASHBOARD_LAYOUT
    )
    store = StoredHistory(REPAIRED_DASHBOARD, inputs, Outputs(spark, output_dir))
    store.load(
        legacy_batch.with_rows(with_true_calendar_year(legacy_batch.rows, inputs))
    )
    return store.read().selectExpr(
        *LINEAGE_COLUMNS,
        "fiscal_year",
        "fiscal_month",
        "old_year",
        "calander_year",
        "NOT old_year <=> calander_year AS changed",
    )


def migrate_ecommerce_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the full e-commerce report: repair both legacy histories, append all extracts, and publish both.

    In the legacy master, double-loaded months are deduplicated and newly mapped partner types are backfilled. In the
    legacy dashboard, calendar years are corrected. Changes are logged to ``audit/<history>/repairs``. To add later
    months, run the ``ecommerce_migrated`` report.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    publication = Publication(ECOMMERCE_MIGRATED, inputs, outputs)
    master = publication.history
    dashboard = StoredHistory(ECOMMERCE_MIGRATED.dashboard.history, inputs, outputs)

    def write_master_audit() -> None:
        if master.old_file and not master.old_file_is_absent():
            repairs_df = compute_master_repairs(
                inputs.old_histories.read(master.old_file, master.layout).rows, inputs
            )
            columns = [
                *LINEAGE_COLUMNS,
                PERIOD,
                "partner",
                "old_partner_type",
                "partner_type",
                "copies",
                "kept_copies",
            ]
            audit_df = repairs_df.filter("changed OR kept_copies < copies").select(
                *columns
            )
            outputs.save(audit_df, "audit", master.history.name, "repairs")

    def write_dashboard_audit() -> None:
        if batch := dashboard.read_old_file():
            audit_df = batch.rows.filter("NOT old_year <=> calander_year").select(
                *LINEAGE_COLUMNS, "old_year", "calander_year"
            )
            outputs.save(audit_df, "audit", dashboard.history.name, "repairs")

    run_concurrently(
        spark, [publication.run, write_master_audit, write_dashboard_audit]
    )
    stores = {"master": master, "dashboard": dashboard}
    return union_all(
        store.listing().select(lit(name).alias("history_name"), "*")
        for name, store in stores.items()
    )
