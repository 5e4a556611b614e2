"""Reconciliation checks: feed-to-report row counts and control totals for histories and archives."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    regexp_replace,
    trunc,
    when,
)

from monthbook.concurrency import run_concurrently
from monthbook.functions import fiscal, keys, legacy
from monthbook.functions.measures import total
from monthbook.jobs.loads import read_master_by_month
from monthbook.jobs.report_rows import ReportRows
from monthbook.operators.columns import stamp_period
from monthbook.operators.history import fill_grid, union_all
from monthbook.periods import PERIOD
from monthbook.plans import campaigns, content, ecommerce, placements
from monthbook.plans.model import Report
from monthbook.sources.inputs import Inputs

# The traffic measure column of each main report.
TRAFFIC_COLUMNS = {
    ecommerce.ECOMMERCE: "logos_served",
    campaigns.CAMPAIGN_TREND: "campaign_impressions",
    content.INLINE_CONTENT: "impressions",
    placements.OS_CAMPAIGN: "impression",
}

# Published calendar columns that legacy runs computed incorrectly, mapped to (report, calendar field).
FAULTY_CALENDAR_COLUMNS = {
    "calander_year": (ecommerce.ECOMMERCE, "calendar_year"),
    "display_month": (campaigns.CAMPAIGN_ASSETS, "month_name"),
    "calendar_month": (content.INLINE_CONTENT, "calendar_month"),
    "calendar_quarter": (content.QUARTERLY_REVIEW, "calendar_quarter"),
}


def ecommerce_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly e-commerce row counts: patched, dropped per rule, kept, and added by duplicate join keys."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rules
    feed_df = ecommerce.ECOMMERCE.read_feed(inputs).rows
    # Order matters: each row is assigned the first matching outcome.
    outcomes = {
        "no_partner": isnull("partner"),
        "internal": col("partner").startswith(rules.internal_prefix),
        "sandbox": col("partner").startswith(rules.sandbox_prefix),
        "no_program": isnull("program"),
        "flagged_program": col("program").contains(rules.flagged_program),
        "kept": lit(True),
    }
    feed_counts = (
        ecommerce.patch_partners(feed_df, inputs)
        .withColumn(
            "fate",
            coalesce(
                *(when(condition, i) for i, condition in enumerate(outcomes.values()))
            ),
        )
        .groupBy(PERIOD)
        .agg(
            count("*").alias("feed_rows"),
            count_if(col("subscriber_id").isin(*rules.ecommerce_patches)).alias(
                "patched"
            ),
            *(
                F.expr(f"count_if(fate = {i}) AS {name}")
                for i, name in enumerate(outcomes)
            ),
        )
    )
    report_counts = (
        ecommerce.stage(feed_df, inputs)
        .groupBy(PERIOD)
        .agg(count("*").alias("report_rows"))
    )
    balance_df = feed_counts.join(report_counts, PERIOD, "left").fillna(
        0, "report_rows"
    )
    return balance_df.selectExpr(
        *feed_counts.columns, "report_rows - kept AS added_by_lookups", "report_rows"
    )


def archive_control_totals(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return monthly and cumulative row counts and traffic per main report, for validating the monthly archives."""
    columns = {
        report: [f"{measure} AS traffic"] for report, measure in TRAFFIC_COLUMNS.items()
    }
    window = (
        Window.partitionBy("report")
        .orderBy(PERIOD)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ReportRows(spark, data_dir, published_dir)
        .stacked(columns)
        .groupBy("report", PERIOD)
        .agg(count("*").alias("month_rows"), F.sum("traffic").alias("month_traffic"))
        .transform(fill_grid, "report", [report.name for report in TRAFFIC_COLUMNS])
        .fillna(0)
        .withColumns(
            {
                f"archive_{metric}": F.sum(f"month_{metric}").over(window)
                for metric in ("rows", "traffic")
            }
        )
    )


def find_double_loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months of the legacy e-commerce master in which every row is duplicated, indicating a repeated load."""
    return (
        read_master_by_month(Inputs(spark, data_dir))
        .rows.groupBy(PERIOD, *ecommerce.LAYOUT.names)
        .agg(count("*").alias("copies"))
        .groupBy(PERIOD)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("copies").alias("least_copies"),
        )
        .withColumn("double_loaded", col("least_copies") >= 2)
    )


def reconcile_master_with_bi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts, logos and revenue between the legacy e-commerce master and its BI history."""
    histories = Inputs(spark, data_dir).old_histories
    master = histories.read(ecommerce.LEGACY_MASTER_FILE, ecommerce.LAYOUT).rows
    master = master.withColumn(
        "month_text", nullif(regexp_replace("month_label", "[^A-Za-z]+", ""), lit(""))
    )
    dfs = {
        "master": master,
        "bi": histories.read(
            ecommerce.DASHBOARD_HISTORY.old_file, ecommerce.DASHBOARD_LAYOUT
        ).rows,
    }
    metrics = {"rows": "1L", "logos": "logos_served", "revenue": "total_revenue"}
    combined_df = union_all(
        df.selectExpr(
            "fiscal_year",
            "month_text",
            *(f"{expr} AS {source}_{name}" for name, expr in metrics.items()),
        )
        for source, df in dfs.items()
    )
    match_status = (
        when(col("bi_rows") == 0, "master_only")
        .when(col("master_rows") == 0, "bi_only")
        .when(
            F.expr(" AND ".join(f"master_{name} = bi_{name}" for name in metrics)),
            "equal",
        )
        .otherwise("differs")
    )
    totals = [
        total(f"{source}_{name}").alias(f"{source}_{name}")
        for name in metrics
        for source in dfs
    ]
    return (
        combined_df.groupBy("fiscal_year", "month_text")
        .agg(*totals)
        .withColumn("verdict", match_status)
    )


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each content landing date, return the month a run on that date reports and how many rows it would misdate."""
    calendar_cols = [
        "fiscal_year",
        "fiscal_month",
        "folder",
        "month_label",
        "month_name",
    ]
    calendar_cols += ["calendar_year", "calendar_month", "calendar_quarter"]
    is_misdated = trunc("report_month", "month") != fiscal.reported_month("run_date")
    return (
        Inputs(spark, data_dir)["inline_fact"]
        .groupBy(col("landed_at").cast("date").alias("run_date"), "report_month")
        .agg(count("*").alias("rows"))
        .groupBy("run_date")
        .agg(
            F.sum("rows").alias("landed_rows"),
            total(when(is_misdated, col("rows"))).alias("misdated_rows"),
        )
        .withColumns(
            {
                "reported_month": fiscal.reported_month("run_date"),
                PERIOD: fiscal.reporting_period("run_date"),
            }
        )
        .transform(stamp_period, *calendar_cols)
        .select(
            "run_date",
            "reported_month",
            PERIOD,
            *calendar_cols,
            "landed_rows",
            "misdated_rows",
        )
    )


def legacy_value_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incorrect legacy value with its correction and affected row count, for parallel-run validation."""
    inputs = Inputs(spark, data_dir)

    def compare_column(
        name: str,
        report: Report,
        source: str,
        correct_fn: Callable,
        legacy_fn: Callable,
    ) -> DataFrame:
        """Count report rows by period and source column, then derive the correct and legacy values once per group."""
        return (
            report.rows(inputs)
            .groupBy(PERIOD, col(source).alias("source"))
            .agg(count("*").alias("rows"))
            .select(
                lit(name),
                PERIOD,
                correct_fn("source").cast("string"),
                legacy_fn("source").cast("string"),
                "rows",
            )
            .toDF("column_name", PERIOD, "correct_value", "legacy_value", "rows")
        )

    comparisons = [
        partial(
            compare_column,
            name,
            report,
            PERIOD,
            fiscal.PERIOD_FIELDS[field],
            legacy.PERIOD_FIELDS[field],
        )
        for name, (report, field) in FAULTY_CALENDAR_COLUMNS.items()
    ]
    strip_fns = [
        partial(module.strip_namespace, prefix=inputs.rules.topic_namespace)
        for module in (keys, legacy)
    ]
    comparisons.append(
        partial(
            compare_column,
            "topic_id",
            campaigns.GATED_CONTENT,
            "feed_topic_id",
            *strip_fns,
        )
    )
    return (
        union_all(run_concurrently(spark, comparisons))
        .groupBy("column_name", PERIOD, "correct_value", "legacy_value")
        .agg(
            F.expr(
                "sum(rows) FILTER (WHERE NOT correct_value <=> legacy_value) AS row_count"
            )
        )
        .filter("row_count IS NOT NULL")
    )
