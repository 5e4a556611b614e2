"""Monthly archives: point-in-time snapshots of a history, unaffected by later reloads or repairs."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from monthbook.operators.history import union_all
from monthbook.periods import PERIOD, Months, folder_name
from monthbook.sources.filesystem import Journal
from monthbook.sources.outputs import Outputs


class Archive:
    """Monthly snapshots of one history, stored in ``archive/<month folder>/<name>``.

    Copying the full history every month would make storage grow quadratically. Each snapshot therefore writes only
    the month versions not yet archived, and its manifest references the rest. Archived data is immutable.
    """

    def __init__(self, outputs: Outputs, name: str):
        self._outputs = outputs
        self._name = name
        self._notes = Journal(outputs.spark, outputs.path("notes", name, "archives"))

    def freeze(
        self,
        period: int,
        read_history: Callable[[Months], DataFrame],
        versions: Mapping[int, str],
    ) -> None:
        """Create the snapshot for ``period`` from the history months listed in ``versions``."""
        paths = {
            (month, version): path
            for entry in self._notes.entries()
            for month, version, path in entry["months"]
        }
        new_path = f"{folder_name(period)}/{self._name}/{uuid.uuid4().hex}"
        months = [
            (month, version, paths.get((month, version), new_path))
            for month, version in versions.items()
        ]
        changed_months = [month for month, _, path in months if path == new_path]
        history_df = read_history(Months.only(*changed_months))
        if changed_months:
            history_df.write.parquet(self._outputs.path("archive", new_path))
        self._notes.append(
            {
                "period": period,
                "schema": history_df.schema.jsonValue(),
                "months": months,
            }
        )

    def read(self, period: int) -> DataFrame:
        """Read the latest snapshot taken for ``period``."""
        manifest = {entry["period"]: entry for entry in self._notes.entries()}.get(
            period
        )
        if manifest is None:
            raise LookupError(f"{self._name} has no archive for {folder_name(period)}")
        spark = self._outputs.spark
        schema = StructType.fromJson(manifest["schema"])
        months_by_path = defaultdict(list)
        for month, _, path in manifest["months"]:
            months_by_path[path].append(month)
        dfs = [
            spark.read.schema(schema)
            .parquet(self._outputs.path("archive", path))
            .filter(col(PERIOD).isin(months))
            for path, months in months_by_path.items()
        ]
        return union_all(dfs or [spark.createDataFrame([], schema)])
