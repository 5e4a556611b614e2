"""Label rows with the connected component of their ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from monthbook.llm.corpus import stored
from monthbook.operators.graphs import connected_components


def with_component(df: DataFrame, id_column: str, edges_df: DataFrame) -> DataFrame:
    """Set ``component`` to the smallest ID in each row's connected component, given edges between ``a`` and ``b``."""
    roots_df = stored(connected_components(stored(edges_df))).withColumnRenamed(
        "node", id_column
    )
    return (
        df.join(roots_df, id_column, "left")
        .withColumn("component", coalesce("root", id_column))
        .drop("root")
    )
