"""One-hot and label encoding against plain pandas, and CSV frame round trips."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.utils import AnalysisException

from gaugeworks.operators import prep
from gaugeworks.plans import events as ev
from gaugeworks.sources import csvio
from gaugeworks.sources.sinks import EmptyFrame
from tests.conftest import data_dir


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_one_hot_events_matches_pandas(spark, data):
    root = data_dir(data)
    got = ev.one_hot_events(spark, root).toPandas().sort_values("event_id").reset_index(drop=True)
    raw = pd.read_parquet(f"{root}/cep_events.parquet").sort_values("event_id")
    raw = raw.reset_index(drop=True)
    want = []
    for c in ("component", "method"):
        for v in sorted(raw[c].dropna().unique(), key=lambda s: s.encode()):
            want.append((f"{c}={v}", (raw[c] == v).astype(int)))
    want.sort(key=lambda x: x[0].encode())
    assert list(got.columns) == ["event_id", "ts", "ms"] + [n for n, _ in want]
    for name, col in want:
        assert got[name].tolist() == col.tolist(), name


def test_label_encode_large_dictionary_path(spark, monkeypatch):
    # made-up values, including a null and repeated values
    rows = [(i, f"v{i % 7}" if i % 5 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, c string")
    small = {r.id: r.ix for r in prep.label_encode(df, "c", "ix").collect()}
    monkeypatch.setattr(prep, "MAX_BROADCAST_VALUES", 2)
    large = {r.id: r.ix for r in prep.label_encode(df, "c", "ix").collect()}
    assert small == large
    assert sorted({v for v in small.values() if v is not None}) == list(range(7))


def test_csv_frame_round_trip(spark, tmp_path):
    # made-up frame with awkward text: commas, quotes, an empty string and a null
    rows = [(1, "a,b", 1.5), (2, 'say "hi"', None), (3, "", -0.25), (4, None, 2.0)]
    df = spark.createDataFrame(rows, "key long, label string, v double")
    back = csvio.write_csv_frame(df.select("label", "v", "key"), str(tmp_path / "f"))
    assert back.columns == ["key", "label", "v"]
    got = sorted((r.key, r.label, r.v) for r in back.collect())
    # CSV has one spelling for null and the empty string: both read back as null.
    assert got == [(1, "a,b", 1.5), (2, 'say "hi"', None), (3, None, -0.25), (4, None, 2.0)]


def test_csv_frame_refusals(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0)], "id long, v double")
    with pytest.raises(ValueError):
        csvio.write_csv_frame(df, str(tmp_path / "nokey"))
    empty = spark.createDataFrame([], "key long, v double")
    with pytest.raises(EmptyFrame):
        csvio.write_csv_frame(empty, str(tmp_path / "empty"))
    holes = spark.createDataFrame([(1, None)], "key long, v double")
    with pytest.raises(csvio.IncompleteRows):
        csvio.write_csv_frame(holes, str(tmp_path / "holes"), require_complete=True)
    with pytest.raises(AnalysisException):
        csvio.read_csv_frame(spark, str(tmp_path / "missing.csv"), df.schema).count()


def test_csv_frames_read_together_keep_their_source(spark, tmp_path):
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "key long, v double")
    b = spark.createDataFrame([(1, 5.0)], "key long, v double")
    csvio.write_csv_frame(a, str(tmp_path / "a"))
    csvio.write_csv_frame(b, str(tmp_path / "b"))
    both = csvio.read_csv_frame(spark, [str(tmp_path / "a"), str(tmp_path / "b")], a.schema,
                                with_source=True)
    per = {r.src: r.n for r in both.groupBy(
        both.source_file.contains("/b/").alias("src")).count().withColumnRenamed(
        "count", "n").collect()}
    assert per == {False: 2, True: 1}
