"""Generate small edge-case input tables in which nearly every row has a data quality issue.

All values, including the corrupted lines, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from itertools import count

import pyarrow as pa

from monthbook.functions.cells import BYTE_ORDER_MARK
from monthbook.plans import catalog
from monthbook.plans.model import Report
from monthbook.sources.layout import Layout
from tests.support import (
    FEED_TABLES,
    make_landing_lines,
    make_legacy_lines,
    read_table_schema,
)

DECOMPOSED = "e\N{COMBINING ACUTE ACCENT}"

# The last two values sort differently by code point and by UTF-16 code unit.
INLINE_TEXTS = [
    "",
    " ",
    "x",
    "X",
    "x ",
    "NA",
    "null",
    "a,b",
    'a "b"',
    '"',
    "a\tb",
    "#1",
    "\\",
]
INLINE_TEXTS += [
    "\0",
    "\0x",
    "\x1a",
    "a\x85\N{LINE SEPARATOR}",
    "${env:HOME}",
    "é",
    DECOMPOSED,
    "ﬁ",
    "😀",
]
TEXTS = [None, None, *INLINE_TEXTS, "a\nb", "a\r\nb", "\r", f"{BYTE_ORDER_MARK}x"]
COUNTS = [None, -5, 0, 0, 1, 2, 7, 365, 1000, 1001, 5_000_000_000]

PARTNERS = [
    "Acme",
    "acme",
    "Acme ",
    "Acne",
    "Bolt",
    "Crate",
    "1Works",
    "1Way",
    " 1W",
    "1w",
    "Dev Sandbox // DEV",
]
PARTNERS += ["Dev Sandbox 2", "Patch One", None, None]
COUNTRIES = [
    "USA",
    "Canada",
    "United States",
    "Russia",
    "Korea, South",
    "South Korea",
    "Korea South",
    "Taiwan",
]
PRODUCTS = ["007", "7", "ab-1", "AB-1", "ab-1 "]
PRICES = [
    "$1,299.99",
    "$5",
    "0.5",
    "1.005",
    "TBD",
    "$",
    "-3",
    "1e3",
    " 4",
    "4\n",
    "٣",
    "$1,2,3",
    ".5",
    "5.",
]
MAP_KEYS = {
    "lcid": ["0409", "409", "0407"],
    "price": ["SuiteHome", "Suite", "nanHome", "nan", "SuiteH"],
    "asset": ["pdfGuide", "pdfDeck", "zipGuide"],
    "catalog": PRODUCTS,
}
FEEDS = {
    "inline_fact": ["inline", "inline", "injected", "ar", "review", "Inline"],
    "logo_fact": ["device", "console", "os"],
    "campaign_fact": ["trend", "trend", "asset", "gated"],
}
VALUES_BY_COLUMN = {
    "partner": PARTNERS,
    "partner_rollup": PARTNERS,
    "partner_type": ["Retailer", "Reseller", "Unmapped"],
    "subscriber_id": [
        "f00d0001",
        "f00d0003",
        "f00d0004",
        "F00D0001",
        "s1",
        "s2",
        "s3",
        "Acme",
    ],
    "pn": PRODUCTS,
    "program": ["Core", "Promo", "X_PLEASE_CHECK", "please_check"],
    "lcid": MAP_KEYS["lcid"],
    "level_1": ["Suite", "SuiteH", "nan", None],
    "level_2": ["Home", "ome", "", None],
    "price": PRICES,
    "download_type": ["pdf", "zip"],
    "asset": ["Guide", "Deck"],
    "campaign_name": ["c1", "c2", "Spring"],
    "true_name": ["Spring", "xxx", "XXX"],
    "topic_id": [
        "node:ms:7",
        "node:ms:security",
        "node:ms:node:ms:7",
        "NODE:MS:7",
        "node:ms:",
        "devices",
    ],
    **dict.fromkeys(
        ["access_country_name", "country", "registered_country", "country_name"],
        COUNTRIES,
    ),
}

NUMBER_CELLS = [
    "1",
    "7",
    "7.0",
    "007",
    "-3",
    "-0",
    "1001",
    "7.00",
    "7.5",
    "0.005",
    "-2.675",
    "+1",
    " 1",
    "1,204",
]
NUMBER_CELLS += [
    "12k",
    "1e3",
    "1.",
    ".5",
    "-",
    "٣",
    "",
    "NaN",
    "#N/A",
    "2147483648",
    "9" * 19,
    "9" * 40,
    "Infinity",
]
LABELS = [
    "01-Jul",
    "1-Jul",
    "'6-Dec",
    '="07-Jan"',
    '="="12-Jun""',
    "01-Aug",
    "001-Jul",
    "Jul",
    "7",
    '=""',
    "1-Jul,2",
]
CELLS_BY_FIELD = {
    "partner": [name for name in PARTNERS if name],
    "fiscal_year": ["FY22", "FY22", "FY21", "fy22", "FY2022", "FY22 "],
    "month_label": LABELS,
    "month_num": ["01", "6", "7.0", "12", "13", "0"],
    "month_text": ["Jul", "Dec", "Jan"],
}
FOLDERS = ["9-2024", "10-2024", "12-2024", "1-2025", "2-2025"]
INVALID_FOLDERS = [
    "01-2025",
    "13-2024",
    "6-2024 old",
    "1-2025\n",
    "1-٢٠٢٥",
    "1-0999",
    "",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sizes = {
        "partner_map": 16,
        "product_map": 7,
        "geo_map": 9,
        "campaign_topic_map": 6,
        "code_maps": 28,
    }
    tables = {
        table: _generate_rows(rng, table, num_rows)
        for table, num_rows in (dict.fromkeys(FEED_TABLES, 240) | sizes).items()
    }
    return tables | {
        "drop_lines": _generate_landing_lines(rng),
        "master_lines": _generate_legacy_history_lines(rng),
    }


def _generate_rows(rng: random.Random, table: str, num_rows: int) -> list[dict]:
    def generate_value(field: pa.Field):
        if field.type == pa.string():
            return rng.choice(
                VALUES_BY_COLUMN.get(field.name, TEXTS) if rng.random() < 0.8 else TEXTS
            )
        return rng.choice(COUNTS if field.type == pa.int64() else COUNTS[:-1])

    def generate_row(line_id: int) -> dict:
        year, month = rng.choice(
            [(2023, 6), (2023, 7), (2023, 12), (2024, 6), (2024, 7), (2024, 8)]
        )
        cutoff_date = (date(year, month, 1) + timedelta(days=70)).replace(
            day=1
        ) - timedelta(days=1)
        landing_date = cutoff_date + timedelta(
            days=rng.choice([-50, -20, -20, 0, 1, 90] if month != 6 else [0])
        )
        map_name = rng.choice(list(MAP_KEYS))
        return {field.name: generate_value(field) for field in schema} | {
            "line_id": line_id,
            "report_month": date(year, month, rng.choice([1, 1, 15, 30])),
            "landed_at": datetime.combine(
                landing_date, rng.choice([time.min, time.max])
            ),
            "feed": rng.choice(FEEDS.get(table, [None])),
            "map_name": map_name,
            "map_key": rng.choice([*MAP_KEYS[map_name], None]),
        }

    schema = read_table_schema(table)
    rows = [
        generate_row(line_id)
        for line_id in rng.sample(range(-num_rows, num_rows), num_rows)
    ]
    duplicates = [
        row | {"line_id": num_rows + i} for i, row in enumerate(rows[: num_rows // 6])
    ]
    return rows + duplicates + ([{}] if table in ("partner_map", "geo_map") else [])


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    extracts = [
        report.feed.extract
        for report in catalog.filter_file_based_reports(catalog.REPORTS.values())
    ]
    file_ids, lines = count(1), []
    for extract in extracts:
        extra_columns = [*extract.dropped, *extract.renamed]
        for folder in [*rng.sample(FOLDERS, 4), rng.choice(INVALID_FOLDERS)]:
            for delivery in rng.choice([[1], [1, 1], [1, 2], [3, 1, 3], [2]]):
                file_lines = _generate_file_lines(
                    rng, extract.layout, extra_columns, "\t"
                )
                lines += make_landing_lines(
                    next(file_ids),
                    f"{folder}/{extract.name}",
                    *file_lines,
                    delivery=delivery,
                )
    for unknown_file in ("Publisher.tsv", "campaign_partner.tsv", "a/b=c %.tsv", ""):
        lines += make_landing_lines(
            next(file_ids),
            f"11-2024/{unknown_file}",
            "visits\tpage",
            "many\tx",
            '1\t"x',
        )
    return _drop_random_headers(rng, lines)


def _generate_legacy_history_lines(rng: random.Random) -> list[dict]:
    def get_legacy_histories(report: Report):
        return [
            history
            for history in (report.history, *report.derived_histories)
            if history.old_file
        ]

    file_ids, lines = count(1), []
    for history in (
        history
        for report in catalog.REPORTS.values()
        for history in get_legacy_histories(report)
    ):
        for _ in range(6 if history.old_file.startswith("ecomm") else 3):
            lines += make_legacy_lines(
                next(file_ids),
                history.old_file,
                *_generate_file_lines(rng, history.layout, ["mobile"], ","),
            )
    return _drop_random_headers(rng, lines)


def _drop_random_headers(rng: random.Random, lines: list[dict]) -> list[dict]:
    remaining_lines = [
        line for line in lines if line["line_no"] > 1 or rng.random() > 0.04
    ]
    return rng.sample(remaining_lines, len(remaining_lines))


def _generate_file_lines(
    rng: random.Random, layout: Layout, extra_columns: list[str], separator: str
) -> list[str]:
    """Generate a header with shuffled, duplicate, missing or wrong-case names, and short, long or malformed records."""

    def get_candidate_values(field) -> list[str]:
        if field.data_type != "string":
            return NUMBER_CELLS
        domain_values = CELLS_BY_FIELD.get(
            field.name, VALUES_BY_COLUMN.get(field.name, [])
        )
        return [
            text for text in domain_values if text is not None and "\n" not in text
        ] * 9 + INLINE_TEXTS

    def quote(cell: str) -> str:
        needs_quoting = separator in cell or cell.startswith('"')
        return (
            '"' + cell.replace('"', '""') + '"'
            if needs_quoting or rng.random() < 0.1
            else cell
        )

    def maybe_corrupt(line: str, probability: float) -> str:
        corruptions = [
            "",
            separator,
            f"{line}{separator}",
            f'"{line}',
            f'"a"b{separator}c',
            f'x{separator}"',
            '""',
            " ",
        ]
        corruptions += [
            line.rpartition(separator)[0],
            f'"a""{separator}',
            f'a"b{separator}"c"',
        ]
        return rng.choice(corruptions) if rng.random() < probability else line

    columns = [
        (field.header, get_candidate_values(field)) for field in layout.fields
    ] + [(name, NUMBER_CELLS) for name in extra_columns]
    if rng.random() < 0.25:
        columns.pop(rng.randrange(len(columns)))
    unexpected_headers = [
        rng.choice(columns)[0],
        "PARTNER",
        "",
        "NA",
        "a=b|c",
        f"a{separator}b",
        "`.",
        "😀",
        "ﬁ",
        "zone",
        "Zone",
    ]
    unexpected_headers += [
        "${env:HOME}",
        "fiscal_period",
        "other_columns",
        "inj",
        "MonthNum",
        "_stage_period",
    ]
    columns += [
        (name, INLINE_TEXTS)
        for name in rng.sample(unexpected_headers, rng.randrange(4))
    ]
    rng.shuffle(columns)
    header = rng.choice(["", BYTE_ORDER_MARK]) + maybe_corrupt(
        separator.join(quote(name) for name, _ in columns), 0.06
    )
    lines = [
        maybe_corrupt(
            separator.join(quote(rng.choice(cells)) for _, cells in columns), 0.25
        )
        for _ in range(rng.choice([0, 4, 8, 8]))
    ]
    return [header, *lines, *lines[: rng.randrange(3)]]
