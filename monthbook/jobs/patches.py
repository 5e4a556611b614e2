"""Resolve missing-partner audit findings by applying subscriber-to-partner patches and reprocessing affected months."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from monthbook.concurrency import run_concurrently
from monthbook.functions.measures import MONEY_TYPE, total
from monthbook.jobs.publication import Publication
from monthbook.operators.history import union_all
from monthbook.periods import PERIOD, Months
from monthbook.plans import campaigns, ecommerce
from monthbook.plans.model import Report, Step
from monthbook.quality.audits import recover_partner_names
from monthbook.session import materialize
from monthbook.sources.inputs import PATCH_TABLE, Inputs
from monthbook.sources.outputs import Outputs
from monthbook.sources.period_table import periods_in

# Reports with subscriber IDs, mapped to (patch step, traffic SQL expression, revenue SQL expression).
PATCHED_REPORTS = {
    ecommerce.ECOMMERCE: (ecommerce.patch_partners, "logos_served", "total_revenue"),
    campaigns.CAMPAIGN_TREND: (
        campaigns.patch_partners,
        "campaign_impressions",
        f"CAST(0 AS {MONEY_TYPE})",
    ),
}

_METRICS = ("rows", "traffic", "revenue")
_SUMMARY_COLUMNS = [
    "patched_rows",
    *(f"{name}_{suffix}" for name in _METRICS for suffix in ("before", "after")),
    "still_flagged",
]


def apply_patch_list(
    patches_df: DataFrame, inputs: Inputs, outputs: Outputs
) -> DataFrame:
    """Patch ``partner`` by ``subscriber_id`` in the history tables and return before and after metrics per month.

    Only months with a changed partner are overwritten, and the audits are regenerated. The patch list is saved as
    ``patches/partner_patches.parquet``. Copy it to the input directory to apply it to all subsequent runs.
    """
    patched_inputs = inputs.with_tables(
        **{PATCH_TABLE: outputs.save(patches_df, "patches", f"{PATCH_TABLE}.parquet")}
    )

    def reprocess(
        report: Report, patch_step: Step, traffic_expr: str, revenue_expr: str
    ) -> DataFrame:
        publication = Publication(report, patched_inputs, outputs)
        feed = report.read_feed(inputs)

        def compute_metrics(suffix: str) -> DataFrame:
            metric_exprs = zip(_METRICS, ("1", traffic_expr, revenue_expr))
            aggregates = [
                total(F.expr(expr)).alias(f"{name}_{suffix}")
                for name, expr in metric_exprs
            ]
            return materialize(
                publication.history.stages().groupBy(PERIOD).agg(*aggregates)
            )

        patched_df = patch_step(
            patch_step(feed.rows, inputs).withColumn("former", col("partner")),
            patched_inputs,
        )
        changes_df = materialize(
            patched_df.groupBy(PERIOD).agg(
                F.expr("count_if(NOT partner <=> former) AS patched_rows")
            )
        )
        before_df = compute_metrics("before")
        if changed_periods := periods_in(changes_df.filter("patched_rows > 0")):
            publication.history.load(
                report.read(patched_inputs, Months.only(*changed_periods))
            )
        audits = {
            audit.name: publication.write_audit(audit, feed) for audit in report.audits
        }
        flagged_df = (
            audits["missing_partners"].read().selectExpr(PERIOD, "1L AS still_flagged")
        )
        return union_all(
            [changes_df, before_df, compute_metrics("after"), flagged_df]
        ).withColumn("report", lit(report.name))

    return (
        union_all(
            run_concurrently(
                inputs.spark,
                [
                    partial(reprocess, report, *args)
                    for report, args in PATCHED_REPORTS.items()
                ],
            )
        )
        .groupBy("report", PERIOD)
        .agg(*(total(name).alias(name) for name in _SUMMARY_COLUMNS))
    )


def apply_partner_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both reports, apply the recovered partner names, and return the impact on traffic and revenue."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)

    def load_history(report: Report) -> None:
        Publication(report, inputs, outputs).history.load(report.read(inputs))

    recover_names = partial(recover_partner_names, spark, data_dir, outputs.folder)
    proposals_df, *_ = run_concurrently(
        spark,
        [recover_names, *(partial(load_history, report) for report in PATCHED_REPORTS)],
    )
    patches_df = proposals_df.selectExpr(
        "subscriber_id", "proposed_partner AS partner"
    ).filter("partner IS NOT NULL")
    return apply_patch_list(patches_df, inputs, outputs)
