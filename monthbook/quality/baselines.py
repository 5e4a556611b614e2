"""Checks that compare each month's feeds with a rolling baseline to detect silent upstream query failures."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile,
    sequence,
    when,
)

from monthbook.concurrency import run_concurrently
from monthbook.functions.fiscal import month_index, index_to_period
from monthbook.functions.measures import safe_divide
from monthbook.operators.history import fill_grid, union_all
from monthbook.periods import PERIOD
from monthbook.plans.catalog import (
    REPORTS,
    TABLE_FEEDS,
    filter_file_based_reports,
    get_landing_file_names,
)
from monthbook.plans.model import Report
from monthbook.session import materialize
from monthbook.sources.feeds import with_period
from monthbook.sources.inputs import Inputs
from monthbook.sources.lines import TextFile

# Number of preceding months in the baseline window.
BASELINE_MONTHS = 6

# Flag a month if its row count deviates from the baseline median by more than this fraction.
VOLUME_TOLERANCE = 0.5

# Flag a column if its null rate minus the baseline null rate exceeds this value.
NULL_TOLERANCE = 0.2

_TABLE_EXTRACT_NAMES = [feed.extract.name for feed in TABLE_FEEDS]
_FILE_ONLY_REPORTS = [
    report
    for report in filter_file_based_reports(REPORTS.values())
    if report.feed.extract.name not in _TABLE_EXTRACT_NAMES
]


def _count_by_month(
    inputs: Inputs, build_agg_exprs: Callable[[list[TextFile]], list[str]]
) -> DataFrame:
    """Compute ``row_count`` and any extra aggregates per ``extract`` and month, scanning each table or file once."""

    def count_rows(
        rows: DataFrame, extract: Column, files: list[TextFile]
    ) -> DataFrame:
        grouped = (
            rows.withColumn("extract", extract)
            .filter("extract IS NOT NULL")
            .groupBy("extract", PERIOD)
        )
        return grouped.agg(
            count("*").alias("row_count"), *map(expr, build_agg_exprs(files))
        )

    def count_table_rows(table: str) -> DataFrame:
        feeds = [feed for feed in TABLE_FEEDS if feed.table == table]
        extract = coalesce(
            *(when(feed.is_own_row(), feed.extract.name) for feed in feeds)
        )
        return count_rows(
            with_period(inputs[table]), extract, [feed.extract for feed in feeds]
        )

    def count_file_rows(report: Report) -> DataFrame:
        return count_rows(
            report.rows(inputs), lit(report.feed.extract.name), [report.feed.extract]
        )

    tasks = [
        partial(count_table_rows, table)
        for table in dict.fromkeys(feed.table for feed in TABLE_FEEDS)
    ]
    return union_all(
        run_concurrently(
            inputs.spark,
            [
                *tasks,
                *(partial(count_file_rows, report) for report in _FILE_ONLY_REPORTS),
            ],
        )
    )


def _baseline_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(month_index(PERIOD))
        .rangeBetween(-BASELINE_MONTHS, -1)
    )


def feed_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a feed is missing or its row count is far above or below the baseline median.

    Covers every month from the first to the last in which any feed has rows, including months with no data at all.
    A feed is expected from its first delivery onward, or in every month if it was never delivered. Missing months are
    excluded from the median.
    """
    verdict = (
        when(isnull("row_count"), "missing")
        .when(isnull("usual_rows"), "no_baseline")
        .when(col("row_count") < col("usual_rows") * (1 - VOLUME_TOLERANCE), "low")
        .when(col("row_count") > col("usual_rows") * (1 + VOLUME_TOLERANCE), "high")
        .otherwise("usual")
    )
    monthly_counts = materialize(
        _count_by_month(Inputs(spark, data_dir), lambda files: [])
    )
    month_range = monthly_counts.agg(
        sequence(F.min(month_index(PERIOD)), F.max(month_index(PERIOD))).alias(
            "indexes"
        )
    )
    month_spine = month_range.select(explode("indexes").alias("index")).select(
        index_to_period("index").alias(PERIOD)
    )
    month_spine = month_spine.withColumn("extract", lit(""))
    first_delivery = F.min(when(isnotnull("row_count"), col(PERIOD))).over(
        Window.partitionBy("extract")
    )
    return (
        fill_grid(
            union_all([monthly_counts, month_spine]),
            "extract",
            [*_TABLE_EXTRACT_NAMES, *get_landing_file_names(_FILE_ONLY_REPORTS)],
        )
        .withColumn("too_early", col(PERIOD) < first_delivery)
        .filter("too_early IS NOT TRUE")
        .drop("too_early")
        .withColumn(
            "usual_rows", percentile("row_count", 0.5).over(_baseline_window("extract"))
        )
        .withColumn("verdict", verdict)
        .fillna(0, "row_count")
    )


def feed_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly null rate of each column a report needs, flagging rates far above the baseline."""

    def build_null_count_exprs(files: list[TextFile]) -> list[str]:
        def build_map_entries(file: TextFile) -> str:
            return ", ".join(
                f"'{name}', count(*) - count({name})" for name in file.layout.names
            )

        cases = " ".join(
            f"WHEN '{file.name}' THEN map({build_map_entries(file)})" for file in files
        )
        return [f"CASE extract {cases} END AS nulls"]

    baseline = _baseline_window("extract", "column_name")
    return (
        _count_by_month(Inputs(spark, data_dir), build_null_count_exprs)
        .select(
            "extract",
            PERIOD,
            explode("nulls").alias("column_name", "null_rows"),
            "row_count",
        )
        .withColumn("null_share", safe_divide("null_rows", "row_count"))
        .withColumn(
            "usual_share",
            safe_divide(
                F.sum("null_rows").over(baseline), F.sum("row_count").over(baseline)
            ),
        )
        .withColumn(
            "stands_out",
            coalesce(expr("null_share - usual_share") > NULL_TOLERANCE, lit(False)),
        )
    )
