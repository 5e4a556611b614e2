"""Publish a full history incrementally, without rewriting unchanged months."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from monthbook.periods import Months
from monthbook.sources.delimited import publish_bi
from monthbook.sources.filesystem import Folder

# Each month's partition folder is named ``<PART>=<period>-<version hash>``.
PART = "monthbook_part"


def publish_in_parts(
    folder: Folder,
    versions: Mapping[int, str],
    read_months: Callable[[Months], DataFrame],
    file_format: str = "csv",
) -> None:
    """Sync ``folder`` to contain exactly the given month versions, with one partition per month.

    Partitions whose name matches the current version are left untouched. All other months are loaded with
    ``read_months`` and written in a single job. The last column it returns must be the period, which is not written.
    Empty months produce header-only output.
    """
    folder.recover()
    partition_values = {
        period: f"{period}-{hashlib.sha256(version.encode()).hexdigest()[:16]}"
        for period, version in versions.items()
    }
    partitions = {
        period: f"{PART}={value}" for period, value in partition_values.items()
    }
    existing = set(folder.names()) - {"_SUCCESS"}
    # A leftover _temporary folder means the initial write failed during commit.
    committed = set() if "_temporary" in existing else existing
    unchanged = {
        partition
        for partition in partitions.values()
        if partition in committed and (folder / partition).names()
    }
    pending_periods = [
        period for period in versions if partitions[period] not in unchanged
    ]

    write_dir = folder.spare() if existing else folder
    if pending_periods:
        df = read_months(Months.only(*pending_periods))
        aliases = [f"cell_{index}" for index in range(len(df.columns) - 1)]
        partition_map = create_map(
            *(
                lit(item)
                for period in pending_periods
                for item in (period, partition_values[period])
            )
        )
        output_df = (
            df.toDF(*aliases, "period")
            .select(*aliases, partition_map[col("period")])
            .toDF(*df.columns[:-1], PART)
        )
        publish_bi(output_df, write_dir.path, file_format, partition_by=[PART])
        for partition in {partitions[period] for period in pending_periods}.difference(
            write_dir.names()
        ):
            publish_bi(
                output_df.drop(PART).limit(0), (write_dir / partition).path, file_format
            )
    if existing:
        folder.swap(
            (folder / name, write_dir / name)
            for name in existing.union(partitions.values()) - unchanged
        )
