"""Clustering and isolation forest: SQL for the frame, laws and brute-force versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import cluster as cl
from gaugeworks.plans import models as md
from tests.conftest import assert_matches_sql, data_dir

F11 = md.FEATURES


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_host_minute_frame(spark, data):
    root = data_dir(data)
    assert_matches_sql(md.host_minute_frame(spark, root), root, md.HOST_MINUTE_FRAME_SQL)


def _arrays(df, cols):
    rows = df.collect()
    return rows, np.array([[r[c] for c in cols] for r in rows], dtype=float)


def test_kmeans_rows_are_nearest_their_centre(spark):
    root = data_dir("sf0.01")
    scaled = md.scaled_frame(spark, root)
    _, out = cl.kmeans(scaled, F11)
    rows, x = _arrays(out, F11)
    lab = np.array([r.cluster for r in rows])
    ks = sorted(set(lab))
    assert len(ks) <= 10
    centres = np.array([x[lab == k].mean(axis=0) for k in ks])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [ks.index(k) for k in lab]]
    assert (own <= d.min(axis=1) + 1e-6).mean() > 0.99


def test_rare_clusters_rule(spark):
    root = data_dir("sf0.01")
    _, out = cl.kmeans(md.scaled_frame(spark, root), F11)
    sizes = {}
    for r in out.collect():
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    mn, mx = min(sizes.values()), max(sizes.values())
    want = 0 if 100 * mn / mx > 21 else sum(v for v in sizes.values() if v == mn)
    assert cl.rare_clusters(out).count() == want


def test_silhouette_matches_brute_force(spark):
    root = data_dir("odd")
    _, out = cl.kmeans(md.scaled_frame(spark, root), F11)
    out = out.checkpoint(eager=True)
    got = cl.silhouette(out, F11, block_rows=200).first()
    rows, x = _arrays(out, F11)
    lab = np.array([r.cluster for r in rows])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert math.isclose(got.silhouette, float(np.mean(s)), rel_tol=1e-9, abs_tol=1e-12)
    assert got.clusters == len(set(lab))


def _brute_dbscan(x, eps, min_pts):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)) <= eps
    core = d.sum(axis=1) >= min_pts
    comp = -np.ones(len(x), dtype=int)
    c = 0
    for i in range(len(x)):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.flatnonzero(d[j] & core):
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    label = comp.copy()
    for i in range(len(x)):
        if not core[i]:
            near = [comp[k] for k in np.flatnonzero(d[i] & core)]
            label[i] = min(near) if near else -1
    return label, core


@pytest.mark.parametrize("data,block", [("odd", 2048), ("sf0.01", 2048), ("sf0.01", 37)])
def test_dbscan_matches_brute_force(spark, data, block):
    # A small block cuts the dense cells into many query and member parts.
    root = data_dir(data)
    z = md.standardised_frame(spark, root)
    out = cl.dbscan(z, md.IDS, F11, 0.9, 10, block=block).orderBy(*md.IDS)
    rows, x = _arrays(out, F11)
    label, core = _brute_dbscan(x, 0.9, 10)
    assert [r.label for r in rows] == label.tolist()
    assert [r.is_core for r in rows] == core.tolist()


def test_dbscan_on_small_planted_groups(spark):
    # made-up points: two tight groups far apart and one isolated point
    pts = [(f"h{i}", i, float(i % 3) * 0.1, 0.0) for i in range(12)]
    pts += [(f"g{i}", i, 50.0 + float(i % 3) * 0.1, 0.0) for i in range(12)]
    pts += [("z", 0, 25.0, 25.0)]
    df = spark.createDataFrame(pts, "host string, minute long, a double, b double")
    out = {(r.host, r.minute): r.label for r in cl.dbscan(df, ["host", "minute"], ["a", "b"], 0.5, 5).collect()}
    assert out[("z", 0)] == -1
    assert {out[(f"g{i}", i)] for i in range(12)} == {0}
    assert {out[(f"h{i}", i)] for i in range(12)} == {1}


def test_clustering_scores_read_the_labels_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(x):
        read.add(1)
        return x

    labels = spark.range(20).select((F.col("id") % 2).cast("string").alias("host"),
                                    F.udf(seen, "long")(F.col("id") % 3).alias("label"))
    assert md.clustering_scores(labels, "host", "label").first().homogeneity < 1
    assert read.value == 20


def test_cluster_quality_formulas(spark):
    root = data_dir("odd")
    labels = md.dbscan_clusters(spark, root)
    got = md.clustering_scores(labels, "host", "label").first()
    rows = labels.collect()
    cls = [r.host for r in rows]
    kl = [r.label for r in rows]
    n = len(rows)

    def ent(v):
        _, c = np.unique(v, return_counts=True)
        p = c / n
        return -(p * np.log(p)).sum()

    pairs = {}
    for a, b in zip(cls, kl):
        pairs[(a, b)] = pairs.get((a, b), 0) + 1
    hck = -sum(v / n * math.log(v / sum(w for (x, y), w in pairs.items() if y == b))
               for (a, b), v in pairs.items())
    hc = ent(cls)
    hom = 1.0 if hc == 0 else 1 - hck / hc
    assert math.isclose(got.homogeneity, hom, abs_tol=1e-9)
    assert -1.0 <= got.adjusted_rand <= 1.0


def test_isolation_forest_ranks_planted_outliers(spark):
    rng = np.random.default_rng(3)
    # made-up frame: 500 normal rows and 5 rows ten times further out
    x = rng.normal(size=(505, 3))
    x[500:] *= 10
    rows = [(f"h{i % 7}", int(i), *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "host string, minute long, a double, b double, c double")
    _, scored = cl.isolation_forest(df, ["host", "minute"], ["a", "b", "c"], contamination=0.01)
    flagged = {r.minute for r in scored.where("anomaly").collect()}
    assert len(flagged & set(range(500, 505))) >= 4
    again = {r.minute for r in cl.isolation_forest(df.repartition(5), ["host", "minute"],
                                                   ["a", "b", "c"], contamination=0.01)[1]
             .where("anomaly").collect()}
    assert again == flagged


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_components_match_breadth_first_search(seed):
    rng = np.random.default_rng(seed)
    n = 200
    src, dst = rng.integers(0, n, 150), rng.integers(0, n, 150)
    adj = {i: set() for i in range(n)}
    for a, b in zip(src, dst):
        adj[int(a)].add(int(b))
        adj[int(b)].add(int(a))
    want = [-1] * n
    for i in range(n):
        if want[i] < 0:
            seen, stack = {i}, [i]
            while stack:
                for k in adj[stack.pop()] - seen:
                    seen.add(k)
                    stack.append(k)
            for k in seen:
                want[k] = min(seen)
    assert cl._components(n, src, dst).tolist() == want


def test_dense_cell_is_cut_into_bounded_groups(spark):
    from pyspark.sql import functions as F
    # made-up points: 600 inside one grid cell, the case a hot behaviour produces
    rng = np.random.default_rng(5)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0.0, 0.5, (600, 2)))]
    df = spark.createDataFrame(pts, "_id long, a double, b double")
    cells = cl._cells(df, ["a", "b"], 0.9)
    plan = cl._block_plan(cells, 50)
    sizes = (cl._neighbourhoods(cells, ["a", "b"], plan)
             .groupBy("_g0", "_g1", "_g2", "_qs", "_ms").count())
    assert sizes.count() == 12 * 12
    assert sizes.agg(F.max("count")).first()[0] <= 150
    out = cl.dbscan(df.withColumnRenamed("_id", "pid"), ["pid"], ["a", "b"], 0.9, 10, block=50)
    assert {r.label for r in out.select("label").distinct().collect()} == {0}


def test_within_radius_equals_direct_formula_at_the_boundary():
    rng = np.random.default_rng(11)
    xq = rng.normal(50.0, 30.0, (40, 11))
    # members placed at exactly the radius (and a hair inside or outside) from queries
    dirs = rng.normal(size=(40, 11))
    dirs /= np.linalg.norm(dirs, axis=1)[:, None]
    xm = np.vstack([xq + 0.9 * dirs, xq + (0.9 + 1e-12) * dirs, xq + (0.9 - 1e-12) * dirs,
                    rng.normal(50.0, 30.0, (40, 11))])
    direct = ((xq[:, None, :] - xm[None, :, :]) ** 2).sum(axis=2) <= 0.81
    assert (cl._within(xq, xm, 0.81) == direct).all()


def test_points_that_no_query_visits_stay_where_they_are(spark):
    # made-up points: a crowd that needs no comparison, and a pair far from it
    pts = [(i, 0.1, 0.1) for i in range(500)] + [(500, 20.0, 20.0), (501, 20.1, 20.1)]
    cells = cl._cells(spark.createDataFrame(pts, "_id long, a double, b double"), ["a", "b"], 0.9)
    queries = cl._around(cells.where("_id >= 500"))
    moved = cl._neighbourhoods(cells, ["a", "b"], cl._block_plan(cells, 50, queries), queries)
    assert sorted((r._id, r._q) for r in moved.collect()) == [(500, False), (500, True), (501, False), (501, True)]


def test_long_chains_of_groups_get_their_smallest_number(spark):
    pairs = spark.range(3000).selectExpr("id + 7 AS _from", "id + 8 AS _to").unionByName(
        spark.createDataFrame([(9001, 9000)], "_from long, _to long"))
    low = {r._l: r._low for r in cl._lowest(pairs).collect()}
    assert low == {i: 7 for i in range(7, 3008)} | {9000: 9000, 9001: 9000}


def test_distances_equal_the_direct_formula_for_near_and_equal_points():
    x = np.random.default_rng(3).normal(5.0, 2.0, (60, 11))
    y = np.vstack([x, x + 1e-9, x + 0.5])
    direct = np.sqrt(((x[:, None, :] - y[None, :, :]) ** 2).sum(axis=2))
    for rows, got in cl._distances(x, y, cells=1000):
        assert np.allclose(got, direct[rows], rtol=1e-9, atol=0)
