"""The URL registry: the first page on which content was injected for each manufacturer and product number."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthbook.operators.columns import copy_column, require_columns
from monthbook.plans.model import History, Report
from monthbook.sources.feeds import TableFeed
from monthbook.sources.inputs import Inputs
from monthbook.sources.layout import Layout, count, text
from monthbook.sources.lines import TextFile

PRODUCT_KEY = ("mfr_name", "pn")

# Columns and header names of the published registry.
LAYOUT = Layout.fixed(
    text("mfr_name"),
    text("sponsor", "Sponsor"),
    text("pn", "ClearMfPn"),
    text("access_country_name"),
    text("requested_language"),
    text("partner", "partner_name"),
    text("url", "Url"),
    text("template_name", "template"),
    count("inj"),
)

EXTRACT = TextFile.strict("injection_url.tsv", LAYOUT.with_headers(inj="Inj"))


def stage(feed: DataFrame, inputs: Inputs) -> DataFrame:
    """Stage all rows, including duplicates. ``line_no`` orders rows within a month for later deduplication."""
    return copy_column(require_columns(feed, ["line_id"]), "line_id", "line_no")


URL_REGISTRY = Report(
    feed=TableFeed("injection_url", None, EXTRACT),
    stage=stage,
    history=History(
        "url_registry", LAYOUT, "injection_url_raw.csv", unique_key=PRODUCT_KEY
    ),
)
