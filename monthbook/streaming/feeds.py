"""Streaming jobs on the feed tables.

No job uses a watermark, so late-arriving rows always count toward their report month. State holds one small entry per
output key, never the input rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from monthbook.concurrency import run_concurrently
from monthbook.functions.fiscal import is_late
from monthbook.functions.measures import total
from monthbook.operators.columns import select_layout
from monthbook.periods import PERIOD
from monthbook.plans import ecommerce
from monthbook.plans.campaigns import CAMPAIGN_TREND
from monthbook.plans.ecommerce import ECOMMERCE
from monthbook.plans.registry import PRODUCT_KEY
from monthbook.quality.audits import find_missing_partner_traffic
from monthbook.rules import Patches
from monthbook.sources.feeds import with_period
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs
from monthbook.streaming.replay import (
    InPlaceSource,
    ReplaySource,
    build_feed_source,
    run_replay,
)
from monthbook.streaming.sinks import MonthlyAppendSink, UpsertSink


def ecommerce_job(
    stream: DataFrame, inputs: Inputs, outputs: Outputs
) -> tuple[MonthlyAppendSink, MonthlyAppendSink]:
    """Build sinks for the e-commerce history and missing-partner audit, using the same rules as the monthly run."""
    feed_df = ECOMMERCE.feed.select(stream)
    stage_df = select_layout(
        ecommerce.stage(feed_df, inputs), [PERIOD, *ecommerce.LAYOUT.names]
    )
    return (
        MonthlyAppendSink(stage_df, outputs, "ecommerce"),
        MonthlyAppendSink(
            ecommerce.missing_partners(feed_df, inputs),
            outputs,
            "ecommerce_missing_partners",
        ),
    )


def inline_totals_job(stream: DataFrame, outputs: Outputs) -> UpsertSink:
    """Build a sink of running totals by month, content feed and partner. Late rows update their report month."""
    keys = [PERIOD, "feed", "partner"]
    totals_df = (
        with_period(stream)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            total("impressions").alias("impressions"),
            total("interactions").alias("interactions"),
            count_if(is_late("report_month", "landed_at")).alias("late_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return UpsertSink(totals_df, keys, outputs, "inline_totals")


def url_registry_job(stream: DataFrame, outputs: Outputs) -> UpsertSink:
    """Build a sink that upserts each product's earliest record by report month and line, even if it arrives late."""
    registry_df = (
        with_period(stream)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min(struct(PERIOD, "line_id", "partner", "url")).alias("first"),
            count("*").alias("sightings"),
        )
        .select(*PRODUCT_KEY, "first.*", "sightings")
    )
    return UpsertSink(registry_df, PRODUCT_KEY, outputs, "url_registry")


def partner_alerts_job(
    ecommerce_stream: DataFrame,
    campaign_stream: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
) -> MonthlyAppendSink:
    """Build a sink that emits one alert per report, month and subscriber, in the batch of its first audit finding."""
    feeds = with_period(ecommerce_stream), with_period(
        campaign_stream.filter(CAMPAIGN_TREND.feed.is_own_row())
    )
    alerts_df = (
        find_missing_partner_traffic(*feeds, inputs)
        .select("report", PERIOD, "subscriber_id")
        .dropDuplicates()
    )
    return MonthlyAppendSink(alerts_df, outputs, "partner_alerts")


def stream_ecommerce_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the e-commerce feed through :func:`ecommerce_job` and return the history."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    source = build_feed_source(
        "ecommerce", "ecomm_fact", ecommerce.EXTRACT.layout.names, inputs, outputs
    )
    history_sink, audit_sink = ecommerce_job(source.stream, inputs, outputs)
    run_replay([history_sink.writer, audit_sink.writer], source)
    return history_sink.read()


def stream_inline_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the content feeds through :func:`inline_totals_job` and return the totals."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    columns = ["feed", "partner", "impressions", "interactions"]
    source = build_feed_source("inline_totals", "inline_fact", columns, inputs, outputs)
    totals_sink = inline_totals_job(source.stream, outputs)
    run_replay([totals_sink.writer], source)
    return totals_sink.read()


def stream_url_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the injected pages through :func:`url_registry_job` and return the registry."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    source = build_feed_source(
        "url_registry",
        "injection_url",
        [*PRODUCT_KEY, "line_id", "partner", "url"],
        inputs,
        outputs,
    )
    registry_sink = url_registry_job(source.stream, outputs)
    run_replay([registry_sink.writer], source)
    return registry_sink.read()


def stream_partner_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the e-commerce and campaign feeds through :func:`partner_alerts_job` and return the alert log."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)

    def build_source(
        table: str, patches: Patches, *columns: str
    ) -> ReplaySource | InPlaceSource:
        patch_columns = sorted({"partner", "subscriber_id"}.union(*patches.values()))
        return build_feed_source(
            "partner_alerts", table, [*patch_columns, *columns], inputs, outputs
        )

    build_ecommerce_source = partial(
        build_source, "ecomm_fact", inputs.rules.ecommerce_patches, "logos_served"
    )
    build_campaign_source = partial(
        build_source,
        "campaign_fact",
        inputs.rules.campaign_patches,
        "feed",
        "campaign_impressions",
    )
    sources = run_concurrently(spark, [build_ecommerce_source, build_campaign_source])
    alerts_sink = partner_alerts_job(
        *(source.stream for source in sources), inputs, outputs
    )
    run_replay([alerts_sink.writer], *sources)
    return alerts_sink.read()
