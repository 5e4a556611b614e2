"""Output paths and table writers for a pipeline run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from monthbook.operators.columns import select_layout
from monthbook.session import new_scratch_path
from monthbook.sources.filesystem import Folder
from monthbook.sources.period_table import Delivered, PeriodTable


class Outputs:
    """An output folder with areas such as ``history`` and ``stage``. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "run")
        )

    def path(self, area: str, *names: str) -> str:
        return "/".join([self.folder, area, *names])

    def save(
        self, df: DataFrame, area: str, *names: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an entire Parquet table and read it back."""
        path = self.path(area, *names)
        Folder(self.spark, path).replace(df.write.partitionBy(*partition_by).parquet)
        return select_layout(
            self.spark.read.schema(df.schema).parquet(path), df.columns
        )

    def save_months(
        self, df: DataFrame, delivered: Delivered | None, area: str, *names: str
    ) -> PeriodTable:
        """Overwrite the partitions for the delivered months in an audit findings or summary table."""
        table = PeriodTable.like(df, self.path(area, *names), sparse=True)
        table.replace_months(df, delivered)
        return table
