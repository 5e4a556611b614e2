"""Overrides for subscriber attributes in extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthbook.operators.values import override_by_key
from monthbook.rules import Patches
from monthbook.sources.inputs import PATCH_TABLE, Inputs


def patch_subscribers(
    feed: DataFrame, inputs: Inputs, static_patches: Patches
) -> DataFrame:
    """Apply the partner patch table, if present, then the report's static patches, which take precedence."""
    if PATCH_TABLE in inputs:
        feed = override_by_key(
            feed,
            "subscriber_id",
            inputs[PATCH_TABLE].select("subscriber_id", "partner"),
        )
    return override_by_key(feed, "subscriber_id", static_patches)
