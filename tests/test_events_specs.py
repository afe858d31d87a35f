"""Complex-event and specification jobs: SQL statements and a brute-force query runner."""

import fnmatch
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from gaugeworks.operators.prep import one_hot_sparse, value_dictionary
from gaugeworks.plans import events as ev
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_cep_extract_order(spark, data):
    root = data_dir(data)
    assert_matches_sql(ev.cep_extract_job(spark, root), root, ev.CEP_EXTRACT_JOB_SQL, ordered=True)


def test_latency_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    got = {(r.component, r.method, r.key): r for r in ev.cep_latency_quantiles(spark, root).collect()}
    df = pq.read_table(f"{root}/cep_events.parquet").to_pandas()
    df = df.dropna(subset=["component", "method", "ms"])
    df["key"] = df["ts"].dt.as_unit("us").astype("int64") // 1000
    df["key"] -= df["key"] % 3_600_000
    groups = df.groupby(["component", "method", "key"])["ms"]
    assert len(got) == groups.ngroups
    for k, vals in groups:
        v = sorted(vals)
        n = len(v)
        r = got[k]
        assert r.events == n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(x - want) for x in ranks) <= 0.01 * n + 1


def test_sparse_encoding_has_no_limit_on_values(spark):
    rows = spark.range(5000).selectExpr("id", "concat('v', id % 2500) AS a", "IF(id % 3 = 0, NULL, id % 7) AS b")
    values = value_dictionary(rows, ["a", "b"])
    names = {r.position: (r.column, r.value) for r in values.collect()}
    assert sorted(names) == list(range(2507)) and [names[i] for i in sorted(names)] == sorted(names.values())
    unseen = rows.unionByName(spark.createDataFrame([(5000, "new", None)], "id long, a string, b long"))
    got = {r.id: [names[i] for i in r.ones] for r in one_hot_sparse(unseen, ["a", "b"], values).collect()}
    assert got == {i: [("a", f"v{i % 2500}")] + [("b", str(i % 7))] * (i % 3 > 0) for i in range(5000)} | {5000: []}
