"""Load context, load levels, incidents and rule backtests: against SQL, and against plain loops on
made-up rows that have ties, several clusters and runs over slot borders."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.operators.alerts import count_alerts, keep_mask
from gaugeworks.operators.asof import asof_join
from gaugeworks.operators.density1d import density_clusters_1d
from gaugeworks.operators.incidents import DEFAULT_RULES, RULE_SCHEMA, merge_incidents, with_default_rules
from gaugeworks.plans import levels as lv
from tests.conftest import assert_matches_sql, data_dir

CASES = [(lv.event_load_context, lv.EVENT_LOAD_CONTEXT_SQL), (lv.dbscan_1d, lv.DBSCAN_1D_SQL),
         (lv.default_rule_incidents, lv.DEFAULT_RULE_INCIDENTS_SQL)]
START = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)


def test_asof_join_takes_the_newest_row_within_the_limit(spark):
    rng, minute = random.Random(3), timedelta(minutes=1)
    at = lambda: START + rng.randrange(400) * minute / 4
    right = [(rng.choice("ab"), at(), i) for i in range(60)] + [("a", START, 99), (None, START, 98)]
    left = [(rng.choice(["a", "b", "c", None]), at(), i) for i in range(300)] + [("a", START, 1000)]
    make = lambda rows: spark.createDataFrame(rows, "host string, ts timestamp, id long")
    got = asof_join(make(left), make(right), ["host"], 600_000_000, F.col("id")).collect()
    want = {}
    for host, ts, i in left:
        near = [(t, j) for h, t, j in right if h == host is not None and timedelta(0) <= ts - t <= 10 * minute]
        want[i] = max(near)[1] if near else None
    assert {r.id: r.match and r.match.id for r in got} == want and len(got) == len(left)


def clusters_by_hand(values: list[float]) -> tuple[list[int], list[bool]]:
    x = np.array(values)
    z = (x - x.mean()) / (x.std() or 1)
    near = np.abs(z[:, None] - z[None, :]) <= 0.9
    core, label, top = near.sum(axis=1) >= 10, np.full(len(x), -1), 0
    for i in np.argsort(z, kind="stable"):
        if core[i] and label[i] < 0:
            todo, label[i] = [i], top
            while todo:
                for k in np.flatnonzero(near[todo.pop()] & core & (label < 0)):
                    label[k] = top
                    todo.append(k)
            top += 1
    for i in np.flatnonzero(~core):
        found = label[near[i] & core]
        label[i] = found.min() if len(found) else -1
    return label.tolist(), core.tolist()


def test_density_clusters_equal_the_search_over_all_pairs(spark):
    rng = np.random.default_rng(4)
    series = {"one value": [3.0] * 12, "few": [1.0, 2.0], "levels": [*rng.normal(0, 1, 80), *rng.normal(90, 1, 60),
              *rng.normal(200, 20, 15), 50.0, 51.0, 400.0]}
    series |= {f"s{i}": list(np.concatenate([rng.uniform(c, c + rng.uniform(0, 9), rng.integers(1, 14))
                                             for c in rng.uniform(0, 60, 12)])) for i in range(8)}
    rows = [(f"{s}/{i}", s, float(v)) for s, values in series.items() for i, v in enumerate(values)]
    data = spark.createDataFrame([*rows, ("x", None, 1.0), ("y", "few", None)], "id string, s string, v double")
    got = {r.id: (r.label, r.is_core) for r in density_clusters_1d(data, "s", "v").collect()}
    want = {f"{s}/{i}": x for s, values in series.items() for i, x in enumerate(zip(*clusters_by_hand(values)))}
    assert got == want
    assert len({label for i, (label, _) in got.items() if i.startswith("levels")} - {-1}) > 1


def test_incidents_reach_over_slots(spark):
    rng = random.Random(5)
    keys = sorted({rng.randrange(4000) for _ in range(500)})
    rows = spark.createDataFrame([("h", k, float(k % 17)) for k in keys] + [("i", 5, 1.0)], "host string, key long, v double")
    got = sorted(tuple(r) for r in merge_incidents(rows, ["host"], "key", "v", 12, 100).where("host = 'h'").collect())
    want, run = [], [keys[0]]
    for k in [*keys[1:], 10**9]:
        if k - run[-1] > 12:
            want.append(("h", run[0], run[-1], len(run), min(x % 17 for x in run) * 1.0, max(x % 17 for x in run) * 1.0))
            run = []
        run.append(k)
    assert got == want and any(a // 100 != b // 100 for _, a, b, *_ in want)


def test_default_rules_fill_groups_without_a_rule(spark):
    metrics = lambda given: sorted(r.metric for r in with_default_rules(spark, given).collect())
    groups = {name: [field for field, *_ in rules] for name, rules in DEFAULT_RULES.items()}
    rule = lambda metric, enabled=True: spark.createDataFrame([(1, metric, "gd", 2.0, enabled)], RULE_SCHEMA)
    assert metrics(None) == sorted(sum(groups.values(), []))
    assert metrics(rule("tx")) == sorted(["tx", *groups["load"], *groups["memory"]])
    assert metrics(rule("tx", False)) == sorted(["tx", *sum(groups.values(), [])])
    assert metrics(spark.createDataFrame([], RULE_SCHEMA)) == metrics(None)


def test_alerts_counted_in_pieces_equal_the_walk(spark):
    rng = random.Random(6)
    fires = {rule: sorted({rng.randrange(9000) for _ in range(n)}) for rule, n in (("a", 2000), ("b", 60), ("c", 1))}
    rows = spark.createDataFrame([(r, k) for r, keys in fires.items() for k in keys * 2], "rule string, key long")
    for gap, piece in ((1, 100), (70, 100), (100, 100), (99, 1000)):
        got = {r.rule: r.alerts for r in count_alerts(rows, "rule", "key", gap, piece).collect()}
        assert got == {r: int(keep_mask(np.array(keys), gap).sum()) for r, keys in fires.items()}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_backtest_counts_what_each_rule_would_do(spark, data):
    root = data_dir(data)
    from tests.conftest import duck
    buckets = duck(root).execute(f"WITH {lv._BUCKETS_SQL} SELECT host, field, key, v FROM b").fetchall()
    rules = [r for r in lv.threshold_spec_parse(spark, root).collect() if r.status == "ok"]
    got = {(r.spec_id, r.position): r for r in lv.rule_spec_backtest(spark, root).collect()}
    assert len(got) == len(rules) > 5
    for rule in rules:
        judged = [b for b in buckets if rule.metric in b[1]]
        fires = [b for b in judged if (b[3] > rule.threshold if rule.bound == "gd" else b[3] < rule.threshold)]
        keys = np.array(sorted({b[2] for b in fires}), np.int64)
        want = (len(judged), len(fires), len({b[0] for b in fires}), int(keep_mask(keys, 1_800_000).sum()),
                int(keys[0]) if fires else None, int(keys[-1]) if fires else None)
        line = got[rule.spec_id, rule.position]
        assert (line.judged, line.fires, line.hosts, line.alerts, line.first_key, line.last_key) == want
