"""Partition sizing for a given input size and cluster."""

from __future__ import annotations

from cartwright.session import TARGET_PARTITION_BYTES, sizing_conf


def test_large_input_sized_by_bytes():
    conf = sizing_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // TARGET_PARTITION_BYTES
    assert conf["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)


def test_small_input_keeps_every_core_busy():
    conf = sizing_conf(10 << 20, 64)
    assert conf["spark.sql.shuffle.partitions"] == "192"
    assert (conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
            == conf["spark.sql.shuffle.partitions"])


def test_partial_partition_rounds_up():
    conf = sizing_conf(TARGET_PARTITION_BYTES * 1000 + 1, 1)
    assert conf["spark.sql.shuffle.partitions"] == "1001"
