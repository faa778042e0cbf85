"""Versioned tables and change logs: replays, interrupted writes, reads."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest

from keelson.sources.store import VersionedTable, default_checkpoints
from keelson.streaming.changelog import ChangeLog


def test_versions_skip_interrupted_folders(spark):
    root = tempfile.mkdtemp(prefix="run-store-")
    table = VersionedTable(spark, root)
    table.write(spark.createDataFrame([(1,)], "x int"))
    # A version folder without _SUCCESS, as an interrupted write leaves it.
    os.makedirs(os.path.join(root, "v00000002"))
    assert table.versions() == [1]
    assert table.next_path().endswith("v00000003")
    back = table.write(spark.createDataFrame([(2,)], "x int"))
    assert [r.x for r in back.collect()] == [2]
    assert [r.x for r in table.read().collect()] == [2]


def test_change_log_replay_is_a_no_op(spark):
    log = ChangeLog(spark, tempfile.mkdtemp(prefix="run-log-"))
    assert log.read("k int, v int").count() == 0
    batch = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    log.append(batch, 0)
    log.append(batch, 0)
    log.append(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    assert sorted(tuple(r) for r in log.read("k int, v int").collect()) == [(1, 10), (1, 11), (2, 20)]


def test_change_log_ignores_half_written_batch(spark):
    root = tempfile.mkdtemp(prefix="run-log-")
    log = ChangeLog(spark, root)
    # An uncommitted folder for batch 0, as a failed attempt leaves it.
    os.makedirs(os.path.join(root, "b000000000000"))
    log.append(spark.createDataFrame([(5, 50)], "k int, v int"), 0)
    assert [tuple(r) for r in log.read("k int, v int").collect()] == [(5, 50)]
    assert len(log.committed()) == 1


def test_change_log_snapshots_keep_the_reduced_table(spark):
    from keelson.operators.records import latest_per_key

    log = ChangeLog(
        spark, tempfile.mkdtemp(prefix="run-log-"),
        reduce=lambda df: latest_per_key(df, ["k"], ["v"]), compact_every=2,
    )
    for b, rows in enumerate([[(1, 1), (2, 5)], [(1, 3)], [(2, 4)], [(3, 9)]]):
        log.append(spark.createDataFrame(rows, "k int, v int"), b)
    assert log.committed()[0].rsplit("/", 1)[-1].startswith("s")
    got = sorted(tuple(r) for r in latest_per_key(log.read("k int, v int"), ["k"], ["v"]).collect())
    assert got == [(1, 3), (2, 5), (3, 9)]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    def session(master: str, output: str):
        return SimpleNamespace(conf={"spark.keelson.output.dir": output}, sparkContext=SimpleNamespace(master=master))

    assert default_checkpoints(session("local[8]", "/data/out")) == "/data/out/_checkpoints"
    assert default_checkpoints(session("yarn", "hdfs://data/out/")) == "hdfs://data/out/_checkpoints"
    for output in ("/data/out", "file:/data/out"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            default_checkpoints(session("yarn", output))
