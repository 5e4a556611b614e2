from __future__ import annotations

from contextlib import contextmanager, suppress
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, lit, raise_error, when

from monthbook.periods import Months
from monthbook.session import CHECKPOINT_DIR_SETTING, materialize, new_scratch_path
from monthbook.sources import delimited
from monthbook.sources.filesystem import TRASH_FOLDER, Folder, Journal
from monthbook.sources.parts import publish_in_parts
from monthbook.sources.period_table import PeriodTable
from tests.awkward import TEXTS
from tests.support import to_multiset, list_data_files, values, written

MONTH_SCHEMA = "fiscal_period int, name string"


@pytest.fixture
def table(spark, tmp_path):
    return PeriodTable(spark, str(tmp_path / "table"), {"name": "string"})


def test_table_is_empty_before_first_write(table):
    assert (table.periods(), table.read().columns, table.read().count()) == (
        [],
        ["fiscal_period", "name"],
        0,
    )


def test_reloading_month_overwrites_only_its_partition(table, frame):
    table.replace_months(frame(MONTH_SCHEMA, (202312, "june"), (202401, "july")))
    june_version = table.version(202312)
    july_version = table.version(202401)
    for _ in range(2):
        table.replace_months(frame(MONTH_SCHEMA, (202401, "again"), (202401, "again")))
    assert to_multiset(table.read()) == to_multiset(
        [(202312, "june"), (202401, "again"), (202401, "again")]
    )
    assert values(table.as_of(202312)) == [(202312, "june")]
    assert (
        table.version(202312) == june_version and table.version(202401) != july_version
    )


def test_empty_delivery_clears_its_partition(table, frame):
    table.replace_months(frame(MONTH_SCHEMA, (202312, "june"), (202401, "july")))
    table.replace_months(frame(MONTH_SCHEMA), delivered=lambda: [202401])
    assert values(table.read()) == [(202312, "june")]


def test_read_prunes_unrequested_partitions(table, frame):
    table.replace_months(frame(MONTH_SCHEMA, (202312, "june"), (202401, "july")))
    assert all(
        "202401" in file for file in table.read(Months.only(202401)).inputFiles()
    )


def test_failed_write_preserves_previous_output(table, frame, tmp_path):
    df = frame(MONTH_SCHEMA, (202401, "july")).repartition(1)
    failing_df = df.withColumn(
        "name", when(isnotnull("name"), raise_error("lost")).otherwise("")
    )
    for write in (
        table.replace_months,
        lambda df: delimited.write_csv(df, str(tmp_path / "export")),
    ):
        write(df)
        with pytest.raises(PySparkException):
            write(failing_df)
    assert values(table.read()) == [(202401, "july")]
    assert written(tmp_path / "export") == [{"fiscal_period": "202401", "name": "july"}]


def test_failed_partition_swap_rolls_back(table, frame, monkeypatch):
    def move_unless_staged(folder: Folder, target: Folder) -> None:
        if TRASH_FOLDER in folder.path and folder.path.endswith("fiscal_period=202401"):
            raise OSError("storage is unreachable")
        original_move_to(folder, target)

    table.replace_months(frame(MONTH_SCHEMA, (202401, "july")))
    original_move_to = Folder.move_to
    monkeypatch.setattr(Folder, "move_to", move_unless_staged)
    with pytest.raises(OSError, match="unreachable"):
        table.replace_months(frame(MONTH_SCHEMA, (202401, "again")))
    assert values(table.read()) == [(202401, "july")]


class SimulatedCrash(BaseException):
    """Simulates process termination: no further changes reach the file system."""


@contextmanager
def killed_after(moves: int):
    def move_or_crash(folder: Folder, target: Folder) -> None:
        if next(move_counter) >= moves:
            raise SimulatedCrash
        original_move_to(folder, target)

    move_counter = count()
    original_move_to = Folder.move_to
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", move_or_crash)
        yield


@pytest.mark.parametrize("moves", range(5))
def test_load_recovers_on_restart_after_crash_between_moves(spark, table, frame, moves):
    table.replace_months(frame(MONTH_SCHEMA, (202312, "june"), (202401, "july")))
    with killed_after(moves):
        table.replace_months(
            frame(MONTH_SCHEMA, (202401, "again")), delivered=lambda: [202312]
        )
    reopened = PeriodTable(spark, table.path, table.column_types)
    assert to_multiset(reopened.read(), "name") == to_multiset(
        ["again"] if moves else ["june", "july"]
    )


def test_publish_recovers_on_restart_after_crash_between_moves(spark, frame, tmp_path):
    def publish(version: str, text: str) -> None:
        df = frame("text string, period int", (text, 202401))
        publish_in_parts(
            Folder(spark, str(tmp_path / "table")), {202401: version}, lambda months: df
        )

    publish("first", "old")
    with killed_after(2):
        publish("second", "new")
    publish("second", "not written again")
    assert written(tmp_path / "table") == [{"text": "new"}]


@pytest.mark.parametrize("month_by_month", [False, True])
def test_partially_committed_first_write_is_ignored(
    table, frame, tmp_path, month_by_month
):
    table.replace_months(frame(MONTH_SCHEMA, (202312, "half of june")))
    (tmp_path / "table/_temporary").mkdir()
    assert (table.periods(), table.read().count()) == ([], 0)
    july_df = frame(MONTH_SCHEMA, (202401, "july"))
    if month_by_month:
        table.take_month(table.draft(july_df), 202401)
    else:
        table.replace_months(july_df)
    assert values(table.read()) == [(202401, "july")]


def test_failed_or_incomplete_part_is_rewritten(spark, frame, tmp_path):
    def publish(version: str, should_fail: bool = False) -> list[str]:
        def build_df(months: Months):
            if should_fail:
                raise OSError("disk full")
            return frame("version string, period int", (version, 202401))

        with suppress(OSError):
            publish_in_parts(
                Folder(spark, str(tmp_path / "table")), {202401: version}, build_df
            )
        return [record["version"] for record in written(tmp_path / "table")]

    assert publish("first") == publish("second", should_fail=True) == ["first"]
    for file in (tmp_path / "table").glob("*/*"):
        file.unlink()
    assert [publish("first"), publish("second")] == [["first"], ["second"]]


def test_overwritten_output_is_moved_to_trash(frame, tmp_path):
    for name in ("first", "second"):
        delimited.write_csv(frame("name string", name), str(tmp_path / "export"))
    assert (written(tmp_path / "export"), written(tmp_path / TRASH_FOLDER)) == (
        [{"name": "second"}],
        [{"name": "first"}],
    )


def test_every_exported_file_has_bom_and_minimal_quoting(spark, tmp_path):
    row = ('="01-Jul"', " a ", "", None, "x,y", "#\\", 365)
    df = spark.range(2, numPartitions=2).select(
        *(lit(cell).cast("string") for cell in row)
    )
    delimited.export_history(
        df.toDF("Month", *"bcdef", "1 - n"), str(tmp_path / "export")
    )
    expected = b'\xef\xbb\xbfMonth,b,c,d,e,f,1 - n\n"=""01-Jul""", a ,,,"x,y",#\\,365\n'
    assert [file.read_bytes() for file in list_data_files(tmp_path / "export")] == [
        expected
    ] * 2


def test_write_stage_partitions_by_month_and_replaces_previous_output(frame, tmp_path):
    schema = "a string, b string, period int"
    stage_dir = tmp_path / "stage"
    delimited.write_stage(frame(schema, ("old", "old", 202201)), str(stage_dir))
    delimited.write_stage(
        frame(schema, ("'01-Jul", "a,b", 202301), ("#", "a\tb", 202310)), str(stage_dir)
    )
    contents_by_month = {
        file.parent.name: file.read_bytes() for file in list_data_files(stage_dir)
    }
    assert contents_by_month == {
        "1-2023": b"a\tb\n'01-Jul\ta,b\n",
        "10-2023": b'a\tb\n#\t"a\tb"\n',
    }


def test_delimited_files_are_read_back_with_declared_types(spark, frame, tmp_path):
    df = frame(
        "pn string, count string, period int",
        ("007", "365.0", 202301),
        ("NA", "12k", 202301),
    )
    delimited.write_stage(df, str(tmp_path / "stage"))
    delimited.export_history(df.drop("period"), str(tmp_path / "export"))
    stage_df = delimited.read_delimited(
        spark, str(tmp_path / "stage/1-2023"), "\t", {"count": "bigint"}
    )
    history_df = delimited.read_delimited(
        spark, str(tmp_path / "export"), ",", {"count": "bigint"}
    )
    assert (
        to_multiset(stage_df, "pn", "count")
        == to_multiset(history_df, "pn", "count")
        == to_multiset([("007", 365), (None, None)])
    )


def test_extreme_rates_round_trip_exactly(spark, frame, tmp_path):
    rates = [0.0001234, 1e-30, 1.5e22, 0.25, -100.0, None]
    path = str(tmp_path / "export")
    delimited.export_history(
        frame("pn string, rate double", *(("p", rate) for rate in rates)), path
    )
    assert set(
        values(delimited.read_delimited(spark, path, ",", {"rate": "double"}), "rate")
    ) == set(rates)


def test_read_lookup_preserves_values_except_null_tokens(spark, frame, tmp_path):
    pairs = [(a, b) for a in TEXTS for b in TEXTS] + [("key", "value")]
    delimited.write_csv(
        frame("key string, value string", *pairs), str(tmp_path / "lookup")
    )
    expected = [
        tuple(None if text in ("", "NA", "null") else text for text in pair)
        for pair in pairs
    ]
    assert to_multiset(
        delimited.read_lookup(spark, str(tmp_path / "lookup"))
    ) == to_multiset(expected)


def test_journal_preserves_append_order(spark, tmp_path):
    for number in range(11):
        Journal(spark, str(tmp_path)).append({"number": number})
    assert Journal(spark, str(tmp_path)).entries() == [
        {"number": number} for number in range(11)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
