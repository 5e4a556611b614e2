"""CSV and TSV I/O for end users and spreadsheets. Each output is a directory of files with the same header."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring_index,
)

from monthbook.concurrency import run_concurrently
from monthbook.functions.cells import BYTE_ORDER_MARK, cast_cell_sql
from monthbook.operators.columns import quoted
from monthbook.periods import folder_name
from monthbook.sources.filesystem import Folder

# Stay below the spreadsheet limit of 1,048,576 rows.
ROWS_PER_FILE = 1_000_000

# Quote only where needed, escape quotes by doubling, preserve whitespace, and write both null and '' as empty cells.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "comment": "\0",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV files that include a header row."""
    writer = _expand_scientific_notation(df).write.partitionBy(*partition_by)
    Folder(df.sparkSession, path).replace(writer.options(**WRITE_OPTIONS).csv)


def export_history(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV files, each with a header and the byte-order mark (BOM) that spreadsheets need."""
    first_col, *other_cols = df.columns
    write_csv(df.toDF(BYTE_ORDER_MARK + first_col, *other_cols), path, partition_by)


def publish_bi(
    df: DataFrame, path: str, file_format: str = "csv", partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a dashboard's source table, as CSV with a BOM or in a typed format such as Parquet."""
    if file_format == "csv":
        export_history(df, path, partition_by)
    else:
        Folder(df.sparkSession, path).replace(
            df.write.partitionBy(*partition_by).format(file_format).save
        )


def write_stage(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with TSV files that include a header row, in monthly directories named like ``1-2023``.

    The last column must hold the period. It is used for partitioning and is not written to the files.
    """
    # Open-layout files can have arbitrary column names, so use a unique name to avoid collisions.
    period_col = f"period_{uuid.uuid4().hex}"
    df = _expand_scientific_notation(df)
    writer = df.toDF(*df.columns[:-1], period_col).write.options(
        **WRITE_OPTIONS, sep="\t", extension="tsv"
    )

    def write_partitions(target_path: str) -> None:
        writer.partitionBy(period_col).csv(target_path)
        stage = Folder(df.sparkSession, target_path)
        renames = {
            old: folder_name(int(old.partition("=")[2]))
            for old in stage.names()
            if old.startswith(period_col)
        }
        run_concurrently(
            df.sparkSession,
            [
                partial((stage / old).move_to, stage / new)
                for old, new in renames.items()
            ],
        )

    Folder(df.sparkSession, path).replace(write_partitions)


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files that share a header, such as staged or exported files, with or without a BOM.

    Columns are strings unless listed in ``types``, and null tokens are converted to null.
    ``multi_line`` allows line breaks inside quoted cells, but makes files unsplittable (one task per file).
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
        "sep": separator,
    }
    df = spark.read.options(**options).csv(path)
    types = dict.fromkeys(df.columns, "string") | dict(types or {})
    return df.selectExpr(
        *(
            f"{cast_cell_sql(quoted(name), dtype)} AS {quoted(name)}"
            for name, dtype in types.items()
        )
    )


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained lookup CSV, with all columns as strings to preserve leading zeros in codes."""
    return read_delimited(spark, path, ",", multi_line=True)


def read_raw_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Return the raw ``record_text`` of every record under ``path``, with its file's parent ``folder``."""
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path)
    lines = lines.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS block", "value"
    )
    lines = lines.withColumn(
        "quotes", expr("""octet_length(value) - octet_length(replace(value, '"'))""")
    )
    # Safe to broadcast: this is a subset of the file paths that the scan has already listed.
    multiline_files = broadcast(
        lines.filter("quotes % 2 = 1").select("file").distinct()
    )
    merged_df = _merge_multiline_records(
        lines.join(multiline_files, "file", "left_semi")
    )
    lines = (
        lines.join(multiline_files, "file", "left_anti")
        .select("file", "value")
        .union(merged_df.drop("record"))
    )
    folder = substring_index(substring_index("file", "/", -2), "/", 1)
    return lines.filter(col("value") != header).select(
        folder.alias("folder"), col("value").alias("record_text")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records. A line starts a new record if it is preceded by an even number of quotes.

    The window is partitioned by file, so each partition has at most :data:`ROWS_PER_FILE` records.
    """
    window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    starts_record = (F.sum("quotes").over(window) - col("quotes")) % 2 == 0
    return (
        lines.withColumn("place", struct("block", monotonically_increasing_id()))
        .withColumn("starts_record", starts_record)
        .withColumn("record", count_if("starts_record").over(window))
        .groupBy("file", "record")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "value")))["value"], "\n"
            ).alias("value")
        )
    )


def _expand_scientific_notation(df: DataFrame) -> DataFrame:
    """Format doubles as plain decimals, since scientific notation is not allowed in numeric cells."""
    if all(dtype != "double" for _, dtype in df.dtypes):
        return df
    aliases = [f"cell_{i}" for i in range(len(df.columns))]
    template = "IF(contains({0}, 'E'), regexp_replace(format_string('%.340f', {0}), '(?<=[0-9])0+$', ''), string({0}))"
    exprs = [
        template.format(alias) if dtype == "double" else alias
        for alias, (_, dtype) in zip(aliases, df.dtypes)
    ]
    return df.toDF(*aliases).selectExpr(*exprs).toDF(*df.columns)
