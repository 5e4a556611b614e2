"""Data quality checks on the landing area, to be reviewed before the monthly run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    expr,
    flatten,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    md5,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from monthbook.concurrency import run_concurrently
from monthbook.functions.cells import cast_cell_sql
from monthbook.functions.fiscal import is_valid_folder, folder_to_period
from monthbook.functions.keys import ascii_lower
from monthbook.functions.measures import total
from monthbook.operators.history import fill_grid, union_all
from monthbook.periods import PERIOD
from monthbook.plans import catalog
from monthbook.session import materialize
from monthbook.sources.inputs import Inputs
from monthbook.sources.lines import IS_DATA_LINE, LINEAGE_COLUMNS
from monthbook.sources.outputs import Outputs

# Header names of the extracts' main measures. A line is quarantined if any of them fails to parse.
MAIN_MEASURES = (
    "Logos_served",
    "Add_to_cart_qty",
    "impressions",
    "inline_content_impressions",
    "review_impressions",
    "visits",
    "Inj",
    "icon_click",
    "EventCount",
)


def _lookup_by_file_name(values: dict[str, object]) -> Column:
    """Look up the row's file name in ``values``, returning null if it is not found."""
    lookup_map = create_map(*(lit(item) for pair in values.items() for item in pair))
    return try_element_at(lookup_map, "file_name")


def route_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the landing area with its period, routing status and latest delivery."""
    routes = (
        dict.fromkeys(catalog.get_landing_file_names(catalog.ROUTED_REPORTS), "routed")
        | dict.fromkeys(
            catalog.get_landing_file_names(catalog.INACTIVE_REPORTS), "dormant"
        )
        | dict.fromkeys(catalog.FILES_WITHOUT_JOB, "no_job")
    )
    route = when(isnull(PERIOD), "bad_folder").otherwise(
        coalesce(_lookup_by_file_name(routes), lit("unknown"))
    )
    file_keys = ["folder", "file_name"]
    deliveries = (
        Inputs(spark, data_dir)
        .landing.lines.groupBy(*file_keys, "delivery")
        .agg(
            count_distinct("file_id").alias("pieces"),
            count_if(expr(IS_DATA_LINE)).alias("data_lines"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    latest_delivery = F.max(struct("delivery", "pieces", "data_lines", "landed_at"))
    return (
        deliveries.groupBy(*file_keys)
        .agg(latest_delivery.alias("latest"), F.sum("data_lines").alias("all_lines"))
        .withColumn(PERIOD, folder_to_period("folder"))
        .withColumns(
            {"route": route, "replaced_lines": expr("all_lines - latest.data_lines")}
        )
        .selectExpr("*", "latest.*")
        .select(
            *file_keys,
            PERIOD,
            "route",
            "delivery",
            "pieces",
            "data_lines",
            "replaced_lines",
            "landed_at",
        )
    )


def missing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in which a routed report's extract is absent or empty, with the last prior period with data."""
    expected_files = catalog.get_landing_file_names(catalog.ROUTED_REPORTS)
    # Unexpected files only establish that their folder exists. Group them under one name to keep cardinality low.
    file_name = when(col("file_name").isin(expected_files), col("file_name")).otherwise(
        ""
    )
    lookback_window = (
        Window.partitionBy("file_name")
        .orderBy(PERIOD)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        Inputs(spark, data_dir)
        .landing.lines.groupBy("folder", file_name.alias("file_name"), "delivery")
        .agg(bool_or(expr(IS_DATA_LINE)).alias("has_data"))
        .groupBy(folder_to_period("folder").alias(PERIOD), "file_name")
        .agg(max_by("has_data", "delivery").alias("has_data"))
        .filter(isnotnull(PERIOD))
        .transform(fill_grid, "file_name", expected_files)
        .select(
            PERIOD,
            "file_name",
            when(isnull("has_data"), "absent")
            .when(~col("has_data"), "empty")
            .alias("problem"),
            F.max(when(col("has_data"), col(PERIOD)))
            .over(lookback_window)
            .alias("last_delivered"),
        )
        .filter("problem IS NOT NULL")
    )


def validate_feed_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the header of each current part file with required columns, and write results partitioned by outcome."""
    extracts = [
        report.feed.extract
        for report in catalog.filter_file_based_reports(catalog.REPORTS.values())
    ]
    required_by_file = {
        extract.name: sorted(extract.required)
        for extract in extracts
        if extract.required
    }
    landing = Inputs(spark, data_dir).landing
    outputs = Outputs(spark, output_dir)
    results = (
        landing.only_current(
            landing.headers(col("file_name").isin(*required_by_file)), *required_by_file
        )
        .withColumn("names", coalesce("names", array()))
        .withColumn(
            "missing", array_except(_lookup_by_file_name(required_by_file), "names")
        )
        .selectExpr(
            "file_id",
            PERIOD,
            "file_name",
            "size(names) AS column_count",
            "array_join(missing, ',') AS missing_columns",
            "IF(size(missing) = 0, 'accepted', 'refused') AS outcome",
        )
    )
    saved_results = outputs.save(results, "audit", "headers", partition_by=["outcome"])
    return saved_results.withColumn("accepted", col("outcome") == "accepted").drop(
        "outcome"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine with all current lines that are malformed or have a non-integer main measure."""
    landing = Inputs(spark, data_dir).landing
    measure_indexes = f"transform(array_intersect(names, array{MAIN_MEASURES}), name -> int(array_position(names, name)) - 1)"
    lines, headers = run_concurrently(
        spark, [partial(landing.only_current, landing.lines), landing.headers]
    )
    headers = headers.selectExpr(
        "file_id", "width", "false AS refused", f"{measure_indexes} AS measures"
    )
    cell = "get(cells, position)"
    has_invalid_measure = f"exists(measures, position -> isnull({cast_cell_sql(cell, 'bigint')}) AND isnotnull({cast_cell_sql(cell)}))"
    bad_lines = (
        landing.split(lines, headers)
        .withColumn(
            "reason", coalesce("reason", when(expr(has_invalid_measure), "bad_number"))
        )
        .filter("reason IS NOT NULL")
        .select(*LINEAGE_COLUMNS, PERIOD, "file_name", "reason", "line_text")
    )
    # Not every file name is a valid directory name. If sanitizing changes a name, append a hash of the original.
    safe_name = substring(regexp_replace("file_name", r"[^\w.-]", "_"), 1, 100)
    partition_value = when(safe_name == col("file_name"), safe_name).otherwise(
        concat_ws("~", safe_name, md5("file_name"))
    )
    rebalanced = bad_lines.withColumn("file", partition_value).hint(
        "rebalance", "file", PERIOD
    )
    return (
        Outputs(spark, output_dir)
        .save(rebalanced, "quarantine", partition_by=["file", PERIOD])
        .drop("file")
    )


def redelivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept, added and removed between the last two deliveries of each redelivered extract.

    Records are compared by column name and value, regardless of row or column order. Duplicates count separately.
    """
    landing = Inputs(spark, data_dir).landing
    file_keys = ["folder", "file_name"]
    delivery_window = Window.partitionBy(*file_keys).orderBy(desc("delivery"))
    last_two_deliveries = materialize(
        landing.lines.select(*file_keys, "delivery")
        .distinct()
        .withColumns(
            {
                "age": row_number().over(delivery_window),
                "before": lead("delivery").over(delivery_window),
            }
        )
        .filter(
            is_valid_folder("folder")
            & expr("age = 2 OR age = 1 AND before IS NOT NULL")
        )
        .selectExpr(*file_keys, "delivery", "age = 1 AS is_latest")
    )
    headers = landing.headers().selectExpr(
        "file_id", "width", "names", "false AS refused"
    )
    cell = cast_cell_sql("get(cells, int(array_position(names, name)) - 1)")
    non_null_cells = f"filter(transform(array_distinct(names), name -> struct(name, {cell} AS value)), c -> isnotnull(c.value))"
    record_counts = (
        landing.split(
            landing.lines.join(last_two_deliveries, [*file_keys, "delivery"]), headers
        )
        .filter("reason IS NULL")
        .groupBy(*file_keys, sort_array(expr(non_null_cells)))
        .agg(
            count_if("is_latest").alias("now"),
            count_if(~col("is_latest")).alias("then"),
        )
        .select(*file_keys, "now", "then")
    )
    unchanged_count = total(least("now", "then"))
    return (
        union_all([last_two_deliveries, record_counts])
        .groupBy(folder_to_period("folder").alias(PERIOD), "file_name")
        .agg(
            F.max("delivery").alias("delivery"),
            F.min("delivery").alias("replaced_delivery"),
            unchanged_count.alias("kept"),
            (total("now") - unchanged_count).alias("added"),
            (total("then") - unchanged_count).alias("removed"),
        )
    )


def history_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each open-layout history's merged schema, the periods each column appears in, and name case conflicts."""
    inputs = Inputs(spark, data_dir)
    reports = [
        report for report in catalog.REPORTS.values() if report.history.layout.is_open
    ]
    legacy_files = {report.history.old_file: report.name for report in reports}
    landing_files = {report.feed.extract.name: report.name for report in reports}
    file_filters = col("file_name").isin(*legacy_files), col("file_name").isin(
        *landing_files
    )
    legacy_headers, landing_headers = run_concurrently(
        spark,
        map(
            partial,
            (inputs.old_histories.headers, inputs.landing.headers),
            file_filters,
        ),
    )
    columns = (
        union_all(
            [
                legacy_headers,
                inputs.landing.only_current(landing_headers, *landing_files),
            ]
        )
        .withColumn("feed", _lookup_by_file_name(legacy_files | landing_files))
        .select(
            "feed", PERIOD, "file_id", posexplode("names").alias("place", "column_name")
        )
        .groupBy("feed", "column_name")
        .agg(
            F.min(struct(PERIOD, "file_id", "place")).alias("first_seen"),
            collect_set(PERIOD).alias("periods"),
        )
    )
    # There is now one row per feed and column name, so the window partitions are small.
    feed_window = Window.partitionBy("feed")
    feed_period_count = array_size(
        array_distinct(flatten(collect_list("periods").over(feed_window)))
    )
    return (
        columns.withColumn(
            "periods_missing",
            (feed_period_count - array_size("periods")).cast("bigint"),
        )
        .filter("column_name != ''")
        .select(
            "feed",
            "column_name",
            row_number()
            .over(feed_window.orderBy("first_seen"))
            .alias("layout_position"),
            array_min("periods").alias("first_period"),
            array_max("periods").alias("last_period"),
            "periods_missing",
            (
                count("*").over(Window.partitionBy("feed", ascii_lower("column_name")))
                > 1
            ).alias("case_clash"),
        )
    )
