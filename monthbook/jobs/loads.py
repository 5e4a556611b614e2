"""Jobs that load history tables outside the monthly run: imports, reloads, merges and snapshots."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, row_number, when

from monthbook.concurrency import run_concurrently
from monthbook.functions.fiscal import is_late
from monthbook.functions.measures import total
from monthbook.jobs.stored_history import StoredHistory
from monthbook.operators.columns import select_layout
from monthbook.operators.history import union_all
from monthbook.operators.joins import join_matching_nulls
from monthbook.periods import (
    ALL_MONTHS,
    LEGACY_PERIOD,
    PERIOD,
    Months,
    folder_name,
    next_period,
    parse_folder,
)
from monthbook.plans import ecommerce
from monthbook.plans.content import INLINE_CONTENT
from monthbook.plans.extracts import PUBLISHER
from monthbook.plans.migration import with_period_from_label
from monthbook.plans.model import History
from monthbook.plans.registry import PRODUCT_KEY, URL_REGISTRY
from monthbook.session import materialize
from monthbook.sources.batch import Batch
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import serialize_other_columns
from monthbook.sources.lines import LINEAGE_COLUMNS
from monthbook.sources.outputs import Outputs
from monthbook.sources.period_table import periods_in

ECOMMERCE_EXTRACTS = History("ecommerce_extracts", ecommerce.EXTRACT.layout)
IMPORTED_MASTER = History("ecommerce_imported", ecommerce.LAYOUT)


def _open_history(
    history: History, spark: SparkSession, data_dir: str, output_dir: str | None
) -> StoredHistory:
    return StoredHistory(history, Inputs(spark, data_dir), Outputs(spark, output_dir))


def _read_with_lineage(store: StoredHistory) -> DataFrame:
    return select_layout(store.read(), [*LINEAGE_COLUMNS, PERIOD, *store.layout.names])


def ingest_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the e-commerce extracts from all monthly folders into one typed table, without applying business rules."""
    store = _open_history(ECOMMERCE_EXTRACTS, spark, data_dir, output_dir)
    store.load(store.inputs.landing.read(ecommerce.EXTRACT))
    return _read_with_lineage(store)


def read_master_by_month(inputs: Inputs) -> Batch:
    """Read the legacy e-commerce master, deriving each row's period from its year and label where parseable."""
    master = inputs.old_histories.read(ecommerce.LEGACY_MASTER_FILE, ecommerce.LAYOUT)
    return master.with_rows(with_period_from_label(master.rows))


def import_master(inputs: Inputs, outputs: Outputs) -> StoredHistory:
    store = StoredHistory(IMPORTED_MASTER, inputs, outputs)
    # The file is the table's only source, so clear partitions for months that are no longer in it.
    store.load(
        replace(
            read_master_by_month(inputs),
            delivered=lambda: {LEGACY_PERIOD, *store.table.periods()},
        )
    )
    return store


def import_master_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the cumulative e-commerce CSV to a typed history table partitioned by month."""
    return _read_with_lineage(
        import_master(Inputs(spark, data_dir), Outputs(spark, output_dir))
    )


def reload_redelivered_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the publisher deliveries in order, each overwriting its month, and return the final metrics per month.

    Deliveries are batched by rank within their month: one load for all first deliveries, one for all second, and so on.
    """
    store = _open_history(PUBLISHER.history, spark, data_dir, output_dir)
    landing = store.inputs.landing
    extract = PUBLISHER.feed.extract
    deliveries_df = (
        landing.lines.filter(col("file_name") == extract.name)
        .select(PERIOD, "delivery")
        .dropna()
        .distinct()
    )
    ranked_df = deliveries_df.withColumn(
        "turn", row_number().over(Window.partitionBy(PERIOD).orderBy("delivery"))
    )
    deliveries, latest = run_concurrently(
        spark, [ranked_df.collect, partial(landing.latest_deliveries, extract.name)]
    )

    metric_dfs = [deliveries_df.withColumn("replaced", lit(False))]
    for rank in sorted({row.turn for row in deliveries}):
        batch_deliveries = {
            row[PERIOD]: row.delivery for row in deliveries if row.turn == rank
        }
        batch = PUBLISHER.staged(
            landing.read_deliveries(extract, batch_deliveries), store.inputs
        )
        store.load(batch)
        superseded = Months.only(
            *(
                period
                for period in batch_deliveries
                if batch_deliveries[period] < latest[period]
            )
        )
        metric_dfs.append(
            batch.rows.filter(superseded.holds_period()).selectExpr(
                PERIOD, "true AS replaced"
            )
        )
    return (
        union_all(
            [
                *metric_dfs,
                store.read().selectExpr(PERIOD, "true AS kept", "impressions"),
            ]
        )
        .groupBy(PERIOD)
        .agg(
            F.max("delivery").alias("delivery"),
            count_if("kept").alias("row_count"),
            total("impressions").alias("impressions"),
            count_if("replaced").alias("replaced_rows"),
        )
    )


def load_late_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load on-time inline content rows, then late-arriving rows, and return before and after metrics per month.

    Months with late-arriving rows are overwritten rather than appended to, so the load is idempotent.
    """
    store = _open_history(INLINE_CONTENT.history, spark, data_dir, output_dir)
    inputs = store.inputs
    late = is_late("report_month", "landed_at")

    def load_months(months: Months, on_time_only: bool) -> None:
        feed = INLINE_CONTENT.read_feed(inputs, months)
        store.load(
            feed.with_rows(
                INLINE_CONTENT.stage(
                    feed.rows.filter(~late) if on_time_only else feed.rows, inputs
                )
            )
        )

    def compute_metrics(suffix: str) -> DataFrame:
        by_month = store.read().groupBy(PERIOD)
        return by_month.agg(
            count("*").alias(f"rows_{suffix}"),
            total("impressions").alias(f"impressions_{suffix}"),
        )

    find_late_periods = partial(
        periods_in, INLINE_CONTENT.feed.rows(inputs).filter(late)
    )
    late_periods, _ = run_concurrently(
        spark, [find_late_periods, partial(load_months, ALL_MONTHS, on_time_only=True)]
    )
    before_df = materialize(compute_metrics("before"))
    if late_periods:
        load_months(Months.only(*late_periods), on_time_only=False)
    comparison_df = before_df.join(compute_metrics("after"), PERIOD, "right").fillna(0)
    return comparison_df.withColumn("reloaded", col(PERIOD).isin(late_periods))


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = "2-2024",
) -> DataFrame:
    """Load the inline content history, then archive and return a snapshot as of the month given by ``folder``."""
    period = parse_folder(folder)
    store = _open_history(INLINE_CONTENT.history, spark, data_dir, output_dir)
    store.load(INLINE_CONTENT.read(store.inputs))
    return select_layout(
        store.archive(period).read(period), [PERIOD, *store.layout.names]
    )


def archive_after_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = "12-2024",
) -> DataFrame:
    """Archive the publisher history as first delivered, load the corrections and the next month, and archive it again.

    Return both snapshots, read after the reload. The first still contains the superseded rows.
    """
    store = _open_history(PUBLISHER.history, spark, data_dir, output_dir)
    landing = store.inputs.landing
    extract = PUBLISHER.feed.extract
    periods = parse_folder(folder), next_period(parse_folder(folder))

    def stage_deliveries(deliveries: dict[int, int]) -> Batch:
        return PUBLISHER.staged(
            landing.read_deliveries(extract, deliveries), store.inputs
        )

    lines_df = landing.lines.filter(
        (col("file_name") == extract.name) & (col(PERIOD) <= periods[0])
    )
    first_deliveries = dict(lines_df.groupBy(PERIOD).agg(F.min("delivery")).collect())
    store.load(stage_deliveries(first_deliveries).after(store.read_old_file()))
    store.archive(periods[0])
    latest_deliveries = landing.latest_deliveries(
        extract.name, Months.between(None, periods[1])
    )
    store.load(
        stage_deliveries(dict(latest_deliveries.items() - first_deliveries.items()))
    )
    archive = store.archive(periods[1])
    snapshots = (
        archive.read(period).select(
            lit(folder_name(period)).alias("archive_folder"), "*"
        )
        for period in periods
    )
    return serialize_other_columns(union_all(snapshots))


def url_registry_monthly_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the URL registry from the legacy file, merge in the new months, and return merge statistics per month.

    The merge is insert-only. All months are merged in a single pass that assigns each product to its earliest month,
    which is equivalent to merging them sequentially.
    """
    registry = _open_history(URL_REGISTRY.history, spark, data_dir, output_dir)
    legacy_batch, new_batch = run_concurrently(
        spark, [registry.read_old_file, partial(URL_REGISTRY.read, registry.inputs)]
    )
    for batch in filter(None, (legacy_batch, new_batch)):
        registry.merge(batch)

    source_counts_df = (
        new_batch.after(legacy_batch)
        .rows.groupBy(*PRODUCT_KEY, PERIOD)
        .agg(count("*").alias("offered"))
    )
    registry_df = registry.read().select(
        *PRODUCT_KEY, col(PERIOD).alias("registered_in")
    )
    # An unpartitioned window is safe here because its input has only one row per month.
    cumulative_window = Window.orderBy(PERIOD).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        join_matching_nulls(source_counts_df, registry_df, PRODUCT_KEY)
        .groupBy(PERIOD)
        .agg(
            F.sum("offered").alias("offered"),
            count_if(col("registered_in") == col(PERIOD)).alias("inserted"),
            total(when(col("registered_in") < col(PERIOD), col("offered"))).alias(
                "already_known"
            ),
        )
        .withColumn("repeated", expr("offered - inserted - already_known"))
        .withColumn("registry_rows", F.sum("inserted").over(cumulative_window))
    )
