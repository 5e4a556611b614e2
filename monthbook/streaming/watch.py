"""Run the streaming jobs incrementally as new files arrive in the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from monthbook.plans import catalog
from monthbook.sources.inputs import LANDING_TABLE, Inputs
from monthbook.sources.outputs import Outputs
from monthbook.streaming import feeds
from monthbook.streaming.deliveries import DeliveryLoader
from monthbook.streaming.growth import get_file_tracker
from monthbook.streaming.replay import run_available_now
from monthbook.streaming.sinks import MonthlyAppendSink, UpsertSink

# Jobs that treat every input file as new rows, mapped to their source tables.
FEED_JOBS = {
    "ecommerce": ["ecomm_fact"],
    "inline_totals": ["inline_fact"],
    "url_registry": ["injection_url"],
    "partner_alerts": ["ecomm_fact", "campaign_fact"],
}

# Every file-based report can also be loaded incrementally as its files land.
STREAMING_JOB_NAMES = (
    *FEED_JOBS,
    *(
        report.name
        for report in catalog.filter_file_based_reports(catalog.REPORTS.values())
    ),
)


def build_sinks(
    job_name: str, inputs: Inputs, outputs: Outputs
) -> Sequence[MonthlyAppendSink | UpsertSink | DeliveryLoader]:
    """Build a job's sinks, main table first. Start their writers with a processing-time trigger to keep the job running."""
    match job_name:
        case "ecommerce":
            return feeds.ecommerce_job(inputs.stream("ecomm_fact"), inputs, outputs)
        case "inline_totals":
            return [feeds.inline_totals_job(inputs.stream("inline_fact"), outputs)]
        case "url_registry":
            return [feeds.url_registry_job(inputs.stream("injection_url"), outputs)]
        case "partner_alerts":
            streams = inputs.stream("ecomm_fact"), inputs.stream("campaign_fact")
            return [feeds.partner_alerts_job(*streams, inputs, outputs)]
        case _:
            return [
                DeliveryLoader(
                    inputs.stream(LANDING_TABLE),
                    catalog.REPORTS[job_name],
                    inputs,
                    outputs,
                )
            ]


def catch_up(inputs: Inputs, outputs: Outputs, names: Sequence[str]) -> None:
    """Update each job's tables with the input files added since its last run.

    Jobs that read the landing area apply corrections. The others would double-count a corrected month, so they reject
    a source table in which a previously seen file has been replaced.
    """
    _require_append_only(inputs, outputs, names)
    run_available_now(
        inputs.spark,
        [
            sink.writer
            for job_name in names
            for sink in build_sinks(job_name, inputs, outputs)
        ],
    )
    _require_append_only(inputs, outputs, names)


def read_live_table(job_name: str, inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Return a job's main table as of its last committed batch."""
    return build_sinks(job_name, inputs, outputs)[0].read()


def _require_append_only(
    inputs: Inputs, outputs: Outputs, names: Sequence[str]
) -> None:
    for job_name in names:
        for table in FEED_JOBS.get(job_name, ()):
            get_file_tracker(job_name, table, inputs, outputs).note()
