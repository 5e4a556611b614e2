"""Predict the type of partners that the partner map does not classify, training on labelled partners' traffic."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from monthbook.functions.measures import safe_divide
from monthbook.operators.joins import join_matching_nulls
from monthbook.operators.lookups import get_unambiguous_partner_types
from monthbook.operators.ranking import number_rows
from monthbook.session import materialize
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs

# Measures whose mean per-impression rate is used as a feature.
RATE_COLUMNS = ("viewport", "interactions", "interacted")

LABEL_COLUMNS = ("known_type", "split")


def build_traffic_features(content: DataFrame) -> DataFrame:
    """Return one row per non-null partner with ``feed_rows`` and a sparse ``features`` vector of values in [0, 1].

    The features are the square roots of the partner's mean rates, and the share of its rows in each program.
    """
    rate_aggs = []
    for name in RATE_COLUMNS:
        rate = expr(
            f"CASE WHEN {name} BETWEEN 0 AND impressions THEN try_divide({name}, impressions) END"
        )
        rate_aggs += [
            F.sum(rate).alias(f"{name}_sum"),
            count(rate).alias(f"{name}_count"),
        ]
    by_program = content.filter("partner IS NOT NULL").groupBy("partner", "program")
    by_program = materialize(by_program.agg(count("*").alias("rows"), *rate_aggs))
    programs = materialize(
        number_rows(
            by_program.select("program").distinct(), [], [col("program")], "number"
        )
    )

    rates = [
        sqrt(zeroifnull(safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))))
        for name in RATE_COLUMNS
    ]
    entry = struct((col("number") + len(RATE_COLUMNS) - 1).alias("index"), "rows")
    # Spark SQL has no sparse vector constructor, but it can parse one from JSON.
    vector_json_sql = f"""to_json(named_struct('vector', named_struct(
        'type', 0, 'size', {len(RATE_COLUMNS) + programs.count()},
        'indices', concat(sequence(0L, {len(RATE_COLUMNS) - 1}), entries.index),
        'values', concat(rates, transform(entries.rows, rows -> rows / feed_rows)))))"""
    features = from_json(
        expr(vector_json_sql), StructType().add("vector", VectorUDT())
    )["vector"]
    return (
        join_matching_nulls(by_program, programs, ["program"])
        .groupBy("partner")
        .agg(
            F.sum("rows").alias("feed_rows"),
            sort_array(collect_list(entry)).alias("entries"),
            array(*rates).alias("rates"),
        )
        .select("partner", "feed_rows", features.alias("features"))
    )


def with_labels(partners: DataFrame, partner_map: DataFrame) -> DataFrame:
    """Add each partner's ``known_type`` label and ``split`` (train, test or unlabelled).

    About a fifth of the labelled partners are held out for testing by name length, which is never used as a feature.
    """
    split = (
        when(isnull("known_type"), "unlabelled")
        .when(length("partner") % 5 == 0, "test")
        .otherwise("train")
    )
    return partners.join(
        get_unambiguous_partner_types(partner_map, "known_type"), "partner", "left"
    ).withColumn("split", split)


def classify(partners: DataFrame) -> DataFrame:
    """Fit a multinomial logistic regression on the train split, and add ``predicted_type`` and ``confidence``."""
    is_train = col("split") == "train"
    types = sorted(
        row.known_type
        for row in partners.filter(is_train).select("known_type").distinct().collect()
    )
    if len(types) < 2:
        only_type = lit(types[0] if types else None).cast("string")
        return partners.withColumns(
            {"predicted_type": only_type, "confidence": when(isnotnull(only_type), 1.0)}
        )

    # Partners with more rows have less noisy features and get more weight; log scaling stops any one from dominating.
    train_df = partners.filter(is_train).withColumns(
        {
            "label": array_position(lit(types), col("known_type")) - 1,
            "weight": log1p("feed_rows"),
        }
    )
    # Regularization makes the problem strictly convex, so the convergence tolerance is enough to stop training.
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.003, maxIter=2**31 - 1
    )
    return (
        estimator.fit(train_df)
        .transform(partners)
        .withColumns(
            {
                "predicted_type": get(lit(types), col("prediction").cast("int")),
                "confidence": array_max(vector_to_array("probability")),
            }
        )
    )


def predict_partner_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every content partner's type from its traffic, and write proposed types for unlabelled partners."""
    content, partner_map = Inputs(spark, data_dir).open("inline_fact", "partner_map")
    partners = materialize(with_labels(build_traffic_features(content), partner_map))
    predictions = classify(partners).select(
        "partner", "feed_rows", *LABEL_COLUMNS, "predicted_type", "confidence"
    )
    proposals = predictions.filter("split = 'unlabelled'").drop(*LABEL_COLUMNS)
    Outputs(spark, output_dir).save(proposals, "proposals", "partner_types")
    return predictions
