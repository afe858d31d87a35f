"""Output tables keep what other runs wrote, and failed or empty runs leave no stale rows."""

from __future__ import annotations

import pytest

from gaugeworks.sources.sinks import EmptyFrame, append_run, write_keyed

ROWS = "key long, value double"


def test_empty_first_run_returns_no_rows(spark, tmp_path):
    out = append_run(spark.createDataFrame([], ROWS), str(tmp_path / "a"), "point", "r1")
    assert out.count() == 0 and {"key", "value", "method", "run_id"} <= set(out.columns)


def test_two_runs_stay_and_an_empty_rerun_clears_its_own(spark, tmp_path):
    path = str(tmp_path / "a")
    append_run(spark.createDataFrame([(1, 1.0)], ROWS), path, "point", "r1")
    append_run(spark.createDataFrame([(2, 2.0)], ROWS), path, "point", "r2")
    assert {(r.key, r.run_id) for r in spark.read.parquet(path).collect()} == {(1, "r1"), (2, "r2")}
    append_run(spark.createDataFrame([], ROWS), path, "point", "r1")
    assert [r.key for r in spark.read.parquet(path).collect()] == [2]


def test_empty_frame_leaves_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "frame")
    write_keyed(spark.createDataFrame([(1, 1.0)], ROWS), path)
    with pytest.raises(EmptyFrame):
        write_keyed(spark.createDataFrame([], ROWS), path)
    assert spark.read.parquet(path).count() == 1
