"""Checks on the legacy history files to detect silent loss of historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit

from monthbook.functions import string_array_literal
from monthbook.plans.catalog import ROUTED_REPORTS
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs


def check_legacy_files(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Return the status of each legacy file that exists or is expected by a routed report.

    Results are written to ``audit/old_files``, partitioned by ``file_status``. Any status but ``present`` is a finding.
    """
    histories = [
        history
        for report in ROUTED_REPORTS
        for history in (report.history, *report.derived_histories)
    ]
    file_names = {
        inputs.rules.old_files.get(history.name, history.old_file)
        for history in histories
    } - {None}
    expected_files = inputs.spark.range(1, numPartitions=1).select(
        explode(string_array_literal(file_names)).alias("file_name")
    )

    legacy_source = inputs.old_histories
    part_keys = ["file_name", "file_id"]
    headers = legacy_source.headers().selectExpr("file_id", "width", "false AS refused")
    parts_by_file = (
        legacy_source.lines.select(part_keys)
        .distinct()
        .join(headers, "file_id", "left")
        .groupBy("file_name")
    )
    lines_by_file = legacy_source.split(legacy_source.lines, headers).groupBy(
        "file_name"
    )
    status = """CASE WHEN claimed IS NULL THEN 'unclaimed' WHEN pieces = 0 THEN 'absent'
                     WHEN bad_pieces > 0 THEN 'unreadable' WHEN record_count = 0 THEN 'empty'
                     ELSE 'present' END AS file_status"""
    file_statuses = (
        parts_by_file.agg(
            count("*").alias("pieces"), count_if(isnull("width")).alias("bad_pieces")
        )
        .join(
            lines_by_file.agg(
                count("*").alias("lines"), count("reason").alias("broken_lines")
            ),
            "file_name",
            "left",
        )
        .withColumn("record_count", col("lines") - col("broken_lines"))
        .join(expected_files.withColumn("claimed", lit(True)), "file_name", "full")
        .fillna(0)
        .selectExpr(
            "file_name", status, "pieces", "bad_pieces", "record_count", "broken_lines"
        )
    )
    return outputs.save(
        file_statuses, "audit", "old_files", partition_by=["file_status"]
    )


def audit_master_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag legacy history files that are absent, unreadable, empty or not referenced by any routed report."""
    return check_legacy_files(Inputs(spark, data_dir), Outputs(spark, output_dir))
