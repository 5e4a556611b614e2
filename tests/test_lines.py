"""Tests for parsing delimited files from line tables. The malformed lines are synthetic test data."""

from __future__ import annotations

from monthbook.periods import Months
from monthbook.sources.layout import FileColumn, Layout, count, text
from monthbook.sources.lines import TextFile
from tests.support import to_multiset, make_landing_lines, make_legacy_lines, values

FIELDS = text("partner"), count("visits", "Visits")
STRICT_FILE = TextFile.strict("visits.tsv", Layout.fixed(*FIELDS))


def test_each_part_file_is_parsed_with_its_own_header(inputs_of):
    inputs = inputs_of(
        drop_lines=[
            *make_landing_lines(
                1,
                "1-2025/visits.tsv",
                "partner\tVisits",
                '"a\t""b"""\t7.0',
                "",
                "short",
            ),
            *make_landing_lines(
                2,
                "1-2025/visits.tsv",
                '\N{BYTE ORDER MARK}"Visits"\tx\tpartner\tpartner',
                '12k\t\t5" \tno',
            ),
        ]
    )
    expected = [
        (202501, 1, 2, 'a\t"b"', 7),
        (202501, 1, 4, "short", None),
        (202501, 2, 2, '5" ', None),
    ]
    assert to_multiset(inputs.landing.read(STRICT_FILE).rows) == to_multiset(expected)


def test_every_data_line_is_parsed_or_rejected_with_reason(inputs_of):
    inputs = inputs_of(
        drop_lines=[
            *make_landing_lines(
                1,
                "1-2025/visits.tsv",
                "partner\tVisits",
                "a\t1",
                '"a\t1',
                '"a"b\t1',
                "a\t1\t",
            ),
            *make_landing_lines(2, "1-2025/visits.tsv", "partner\tvisits", "a\t1"),
            *make_landing_lines(3, "1-2025/visits.tsv", '"partner\tVisits', "a\t1"),
            *make_landing_lines(4, "1-2025/visits.tsv", "lost", "a\t1")[1:],
        ]
    )
    batch = inputs.landing.read(STRICT_FILE)
    assert values(batch.rows, "file_id", "line_no") == [(1, 2)]
    reasons = [
        "bad_quote",
        "bad_quote",
        "too_many_cells",
        "refused_piece",
        "no_header",
        "no_header",
    ]
    assert values(batch.rejects.orderBy("file_id", "line_no"), "reason") == reasons


def test_reads_only_latest_delivery_from_valid_folders(inputs_of):
    header = "partner\tVisits"
    landing = inputs_of(
        drop_lines=[
            *make_landing_lines(1, "1-2025/visits.tsv", header, "replaced"),
            *make_landing_lines(
                2, "1-2025/visits.tsv", header, "corrected", delivery=2
            ),
            *make_landing_lines(3, "2-2025/visits.tsv", header, "withdrawn"),
            *make_landing_lines(4, "2-2025/visits.tsv", header, delivery=2),
            *make_landing_lines(5, "3-2025/visits.tsv", header, "only"),
            *make_landing_lines(
                6, "03-2025/visits.tsv", header, "invalid folder", delivery=9
            ),
            *make_landing_lines(
                7, "3-2025/Visits.tsv", header, "other name", delivery=9
            ),
        ]
    ).landing
    assert to_multiset(landing.read(STRICT_FILE).rows, "partner") == to_multiset(
        ["corrected", "only"]
    )
    assert set(landing.read(STRICT_FILE).delivered()) == {202501, 202502, 202503}
    assert values(landing.read(STRICT_FILE, Months.only(202503)).rows, "partner") == [
        "only"
    ]


def test_open_layout_preserves_extra_columns_with_case_sensitive_names(inputs_of):
    file = TextFile(
        "visits.tsv",
        Layout.open(*FIELDS),
        renamed={"hits": "Visits"},
        dropped=["mobile"],
    )
    lines = make_landing_lines(
        1,
        "1-2025/visits.tsv",
        "Partner\tVisits\tmobile\thits\tzone\tZone",
        "a\t1\tyes\t2\tNA\tz",
    )
    batch = inputs_of(drop_lines=lines).landing.read(file)
    assert values(batch.rows, "partner", "visits", "other_columns") == [
        (None, 2, {"Partner": "a", "Zone": "z"})
    ]
    names = ["Partner", "visits", "zone", "Zone"]
    assert batch.columns_by_period() == {
        202501: [FileColumn(name, name == "visits") for name in names]
    }


def test_legacy_files_are_not_rejected_on_schema_mismatch(inputs_of):
    inputs = inputs_of(
        master_lines=make_legacy_lines(
            1, "visits_raw.csv", "\N{BYTE ORDER MARK}Visits,x", '365.0,"a,b"'
        )
    )
    assert values(
        inputs.old_histories.read("visits_raw.csv", STRICT_FILE.layout).rows
    ) == [(0, 1, 2, None, 365)]
