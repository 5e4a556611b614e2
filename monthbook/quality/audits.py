"""Audits of high-traffic rows with no partner name. Reports drop these rows, so they should be patched promptly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from monthbook.functions.measures import total
from monthbook.operators.history import union_all
from monthbook.plans import campaigns, ecommerce, placements
from monthbook.plans.model import Report, Step
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs


def _write_audit(
    report: Report, audit_step: Step, inputs: Inputs, output_dir: str | None
) -> DataFrame:
    outputs = Outputs(inputs.spark, output_dir)
    batch = report.feed.read(inputs)
    return outputs.save_months(
        audit_step(batch.rows, inputs),
        batch.delivered,
        "audit",
        report.name,
        "missing_partners",
    ).read()


def audit_ecommerce_partners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List e-commerce rows above the traffic threshold that still have no partner after patching, by month."""
    return _write_audit(
        ecommerce.ECOMMERCE,
        ecommerce.missing_partners,
        Inputs(spark, data_dir),
        output_dir,
    )


def audit_campaign_partners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List campaign rows above the traffic threshold that still have no partner after patching, by month."""
    return _write_audit(
        campaigns.CAMPAIGN_TREND,
        campaigns.trend_missing_partners,
        Inputs(spark, data_dir),
        output_dir,
    )


def audit_os_campaign_partners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List operating-system campaign rows above the traffic threshold that have no partner, by month."""
    inputs = Inputs(spark, data_dir)
    report = placements.OS_CAMPAIGN
    inputs.open(report.feed.table, *report.lookups)
    return _write_audit(report, placements.os_missing_partners, inputs, output_dir)


def find_missing_partner_traffic(
    ecommerce_feed: DataFrame, trend_feed: DataFrame, inputs: Inputs
) -> DataFrame:
    """Union the two subscriber-level audits, with ``report`` and ``traffic`` columns. Supports streaming feeds."""

    def normalize_findings(
        findings: DataFrame, report: Report, measure: str
    ) -> DataFrame:
        return findings.withColumnRenamed(measure, "traffic").withColumn(
            "report", lit(report.name)
        )

    ecommerce_findings = ecommerce.missing_partners(ecommerce_feed, inputs)
    trend_findings = campaigns.trend_missing_partners(trend_feed, inputs)
    return normalize_findings(
        ecommerce_findings, ecommerce.ECOMMERCE, "logos_served"
    ).unionByName(
        normalize_findings(
            trend_findings, campaigns.CAMPAIGN_TREND, "campaign_impressions"
        )
    )


def recover_partner_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a patch list proposing each flagged subscriber's most frequent partner name from its other rows."""
    inputs = Inputs(spark, data_dir)
    ecomm_fact, campaign_fact = inputs.open("ecomm_fact", "campaign_fact")
    feeds = [
        ecommerce.ECOMMERCE.feed.select(ecomm_fact),
        campaigns.CAMPAIGN_TREND.feed.select(campaign_fact),
    ]
    flagged = (
        find_missing_partner_traffic(*feeds, inputs)
        .filter("subscriber_id IS NOT NULL")
        .groupBy("subscriber_id")
        .agg(
            count("*").alias("flagged_rows"), total("traffic").alias("flagged_traffic")
        )
    )
    most_frequent_partners = (
        union_all(feed.select("subscriber_id", "partner").dropna() for feed in feeds)
        .groupBy("subscriber_id", "partner")
        .agg((-count("*")).alias("rank"))
        .groupBy("subscriber_id")
        .agg(
            count("*").alias("names_seen"),
            F.min(struct("rank", "partner")).alias("best"),
        )
    )
    proposals = flagged.join(
        most_frequent_partners, "subscriber_id", "left"
    ).selectExpr(
        *flagged.columns,
        "coalesce(names_seen, 0) AS names_seen",
        "best.partner AS proposed_partner",
        "coalesce(-best.rank, 0) AS supporting_rows",
    )
    return Outputs(spark, output_dir).save(proposals, "proposals", "partner_names")
