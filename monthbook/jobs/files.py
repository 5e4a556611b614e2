"""Jobs that write spreadsheet-compatible CSV and TSV files and read their contents back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from monthbook.concurrency import run_concurrently
from monthbook.jobs.publication import Publication
from monthbook.operators.columns import select_layout
from monthbook.operators.history import union_all
from monthbook.operators.joins import with_group_aggregates
from monthbook.plans.campaigns import CAMPAIGN_TREND
from monthbook.plans.placements import DEVICE_RECOMMENDATIONS
from monthbook.sources import delimited
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs

MANUAL_LOOKUPS = ("partner_map", "product_map", "geo_map", "campaign_topic_map")


def write_stage_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the device report's staged rows as TSV, partitioned by month, and return the raw records written."""
    inputs = Inputs(spark, data_dir)
    report = DEVICE_RECOMMENDATIONS
    path = Publication(report, inputs, Outputs(spark, output_dir)).write_stage(
        report.rows(inputs)
    )
    return delimited.read_raw_records(
        spark, path, header="\t".join(report.history.layout.headers)
    )


def export_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the campaign trend as spreadsheet-compatible CSV and return the raw records written."""
    layout = CAMPAIGN_TREND.history.layout
    path = Outputs(spark, output_dir).path("export", CAMPAIGN_TREND.name)
    delimited.export_history(
        layout.to_file(CAMPAIGN_TREND.rows(Inputs(spark, data_dir))), path
    )
    return delimited.read_raw_records(
        spark, path, header=",".join(layout.headers)
    ).select("record_text")


def load_lookup_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookups as CSV for manual editing, read them back as the reports would, and add a row count per key.

    Duplicate keys fan out feed rows when joined. Values matching a null token, such as the region ``NA``, become null.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)

    def round_trip_lookup(name: str) -> DataFrame:
        path = outputs.path("lookups", name)
        columns = inputs[name].columns
        delimited.write_csv(inputs[name], path)
        value_columns = [f"value_{index}" for index in range(1, len(columns))]
        lookup_df = select_layout(delimited.read_lookup(spark, path), columns).toDF(
            "lookup_key", *value_columns
        )
        return lookup_df.select(lit(name).alias("lookup"), "*")

    combined_df = union_all(
        run_concurrently(
            spark, [partial(round_trip_lookup, name) for name in MANUAL_LOOKUPS]
        )
    )
    return with_group_aggregates(
        combined_df, ["lookup", "lookup_key"], count("*").alias("key_rows")
    )
