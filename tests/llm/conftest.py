from __future__ import annotations

from functools import partial

import pytest

from monthbook.llm import corpus
from tests.llm.texts import documents
from tests.support import get_physical_plan


@pytest.fixture
def docs(spark):
    """Build a documents DataFrame from an ID-to-text mapping, adding edge-case rows and columns."""
    return partial(documents, spark)


@pytest.fixture
def many_partitions(setting):
    """Disable partition coalescing and automatic broadcast joins so small inputs are processed like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate DataFrame materialized during the test."""
    plans, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    return plans
