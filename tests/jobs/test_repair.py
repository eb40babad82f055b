"""Tests for bans and corrections, including crashes and retries."""

from pathlib import Path

import pytest

from skillboard.jobs import warehouse as stores
from skillboard.rules import RankingRun
from skillboard.schemas import BACKUP_FILES, RAW
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    RUN_DATE,
    fetch,
)
from tests.support.spark import make_df, get_physical_plan

RUN = RankingRun(RUN_DATE)


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1_000, False)])
def test_ban_list_is_broadcast_only_within_size_limit(
    spark, warehouse, as_if_large, monkeypatch, length, is_broadcast
):
    monkeypatch.setattr(stores, "MAX_BROADCAST_BAN_BYTES", 1_000)
    df = make_df(
        spark, [("cheat",), ("x" * length,), ("fair",), (None,)], "nickname string"
    )
    for name in ("cheat", "x" * length):
        warehouse.banned.append(make_df(spark, [(name,)], "nickname string"))
        filtered_df = warehouse.without_banned(df, "nickname")
    assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == is_broadcast
    assert_same_rows(filtered_df, [("fair",), (None,)])
