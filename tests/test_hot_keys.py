"""Tests that hot key detection shuffles far less data than the joins it supports."""

from __future__ import annotations

from linkset.operators.skew import HotKeys
from tests.shuffles import NO_AQE_NO_BROADCAST_CONF, record_shuffled_rows


def test_hot_key_detection_does_not_shuffle_all_keys(spark, configure, monkeypatch):
    configure(NO_AQE_NO_BROADCAST_CONF)
    df = spark.range(450_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    shuffle_counts = record_shuffled_rows("take", spark, monkeypatch)
    hot_keys = HotKeys.find(df, ["key"])
    assert sum(shuffle_counts) < 5_000
    assert df.filter(hot_keys.is_hot()).count() == 150_000
