"""Unsupervised detectors: k-means, rare clusters, silhouette, Gaussian mixture,
isolation forest and density clustering (DBSCAN).

K-means and the Gaussian mixture are Spark ML estimators. Isolation forest and
DBSCAN are built from DataFrame steps: per-tree samples and per-cell
neighbourhoods are groups of bounded size handed to numpy with applyInPandas,
and everything between them (sampling, neighbour counts, label propagation) is
plain joins and aggregates.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.operators.prep import with_constants
from gaugeworks.operators.series import dense_row_ids
from gaugeworks.session import ensure_checkpoint_dir, work_dir


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


# ---------------------------------------------------------------- k-means


def kmeans(df: DataFrame, features: list[str], k: int = 10, seed: int = 10,
           max_iter: int = 100, tol: float = 1e-9):
    """(model, rows with ``cluster``): Lloyd iterations run to convergence so each row
    is assigned to the nearest of the final centres."""
    est = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                 predictionCol="cluster")
    model = est.fit(assemble(df, features))
    out = model.transform(assemble(df, features)).drop("features")
    return model, out.withColumn("cluster", F.col("cluster").cast("int"))


def rare_clusters(clustered: DataFrame, balance_pct: float = 21.0) -> DataFrame:
    """Members of the smallest clusters, unless 100 * smallest / largest > balance_pct."""
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    bounds = sizes.agg(F.min("cluster_size").alias("mn"), F.max("cluster_size").alias("mx"))
    rare = with_constants(sizes, bounds).where((F.col("cluster_size") == F.col("mn"))
                      & (F.lit(100.0) * F.col("mn") / F.col("mx") <= F.lit(balance_pct)))
    return clustered.join(F.broadcast(rare.select("cluster", "cluster_size")), "cluster")


def _distances(xq: np.ndarray, xm: np.ndarray, cells: int = 250_000):
    """(query rows, their Euclidean distances to all of ``xm``) by steps that fit a processor's cache.

    One matrix product gives |x|^2 + |y|^2 - 2 x.y. Where little is left of these sums rounding
    would show, so such pairs are taken from the differences.
    """
    qn, mn = (xq * xq).sum(axis=1), (xm * xm).sum(axis=1)
    left = np.column_stack([-2.0 * xq, qn, np.ones(len(xq))])
    right = np.vstack([xm.T, np.ones(len(xm)), mn])
    step = max(1, cells // max(1, len(xm)))
    for s in range(0, len(xq), step):
        rows = slice(s, s + step)
        d = left[rows] @ right
        r, c = np.nonzero(d <= 1e-6 * (qn[rows].max() + mn.max()))
        d[r, c] = ((xq[rows][r] - xm[c]) ** 2).sum(axis=1)
        yield rows, np.sqrt(d, out=d)


def silhouette(df: DataFrame, features: list[str], cluster: str = "cluster",
               block_rows: int = 5_000) -> DataFrame:
    """Mean silhouette with Euclidean distances, exactly.

    Mean distances to every cluster need all point pairs, so the work is split
    into tiles, one for every two blocks: a tile holds two blocks of rows (never the
    whole frame), and numpy returns per point and cluster the distance sum and count.
    Only those partial sums leave a tile; no pair is materialised as a row, and each
    distance is taken once for both of its points. Each point travels to as many
    tiles as there are blocks, so larger blocks mean less shuffle; the distance
    temporaries inside a tile stay capped whatever the block size.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pts = df.select(F.monotonically_increasing_id().alias("_pid"), F.col(cluster).alias("_c"),
                    *features).checkpoint(eager=True)
    blocks = max(1, math.ceil(pts.count() / block_rows))
    pts = pts.withColumn("_b", F.pmod(F.xxhash64("_pid"), F.lit(blocks)).cast("int"))
    tiles = pts.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"_qb": F.least("_b", "_k"), "_mb": F.greatest("_b", "_k")})

    def tile(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_c", kind="stable")
        one, other = int(pdf["_qb"].iloc[0]), int(pdf["_mb"].iloc[0])
        a, b = pdf[pdf["_b"] == one], pdf[pdf["_b"] == other]
        (ca, _, na), (cb, first, nb) = (np.unique(x["_c"].to_numpy(), return_index=True, return_counts=True)
                                        for x in (a, b))
        to_b, to_a = np.zeros((len(a), len(cb))), np.zeros((len(b), len(ca)))
        if len(a) and len(b):
            centre, at = a[features].to_numpy(float).mean(axis=0), np.searchsorted(ca, a["_c"].to_numpy())
            for rows, d in _distances(a[features].to_numpy(float) - centre, b[features].to_numpy(float) - centre):
                to_b[rows] = np.add.reduceat(d, first, axis=1)
                found, start = np.unique(at[rows], return_index=True)
                to_a[:, found] += np.add.reduceat(d, start, axis=0).T
        sides = [(a, to_b, cb, nb), (b, to_a, ca, na)][:1 if one == other else 2]
        return pd.concat([pd.DataFrame({
            "_pid": np.repeat(x["_pid"].to_numpy(), len(c)), "_oc": np.tile(c, len(x)),
            "_sum": total.ravel(), "_n": np.tile(n, len(x))}) for x, total, c, n in sides], ignore_index=True)

    sums = (tiles.groupBy("_qb", "_mb")
            .applyInPandas(tile, "_pid long, _oc int, _sum double, _n long")
            .groupBy("_pid", "_oc").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
    own = pts.select("_pid", "_c")
    per = sums.join(own, "_pid")
    a = per.where(F.col("_oc") == F.col("_c")).select(
        "_pid", F.when(F.col("_n") > 1, F.col("_sum") / (F.col("_n") - 1)).alias("a"),
        (F.col("_n") == 1).alias("single"))
    b = per.where(F.col("_oc") != F.col("_c")).groupBy("_pid").agg(
        F.min(F.col("_sum") / F.col("_n")).alias("b"))
    s = a.join(b, "_pid", "left").select(
        F.when(F.col("single") | F.col("b").isNull(), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")).alias("s"))
    clusters = df.select(cluster).distinct().count()
    return s.agg(F.avg("s").alias("silhouette")).select(
        "silhouette", F.lit(clusters).cast("bigint").alias("clusters"))


# ---------------------------------------------------------------- Gaussian mixture


def gaussian_mixture(df: DataFrame, features: list[str], k: int = 6, seed: int = 7,
                     quantile: float = 0.01):
    """(model, rows with component, log_likelihood, anomaly): rows whose mixture
    log-density falls in the lowest ``quantile`` are anomalies."""
    ensure_checkpoint_dir(df.sparkSession)
    model = GaussianMixture(k=k, seed=seed, featuresCol="features", predictionCol="component",
                            probabilityCol="probability").fit(assemble(df, features))
    scored = model.transform(assemble(df, features))
    weights = [float(w) for w in model.weights]
    gs = model.gaussians
    params = [(np.asarray(g.mean.toArray()), np.asarray(g.cov.toArray())) for g in gs]

    def log_density(it):
        for pdf in it:
            x = np.vstack(pdf["_x"].to_numpy())
            dens = np.zeros(len(x))
            for w, (mu, cov) in zip(weights, params):
                cov = cov + np.eye(len(mu)) * 1e-9
                inv, (sign, logdet) = np.linalg.pinv(cov), np.linalg.slogdet(cov)
                diff = x - mu
                md = np.einsum("ij,jk,ik->i", diff, inv, diff)
                dens += w * np.exp(-0.5 * (md + logdet + len(mu) * math.log(2 * math.pi)))
            yield pdf.assign(log_likelihood=np.log(np.maximum(dens, 1e-300))).drop(columns="_x")

    base = scored.withColumn("_x", vector_to_array("features")).drop("features")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema.fields
                        if f.name not in ("_x", "probability")] + ["log_likelihood double"])
    out = base.drop("probability").mapInPandas(log_density, schema).checkpoint(eager=True)
    cut = out.agg(F.percentile_approx("log_likelihood", quantile, 10_000)).first()[0]
    return model, out.withColumn("component", F.col("component").cast("int")).withColumn(
        "anomaly", F.col("log_likelihood") <= F.lit(cut))


# ---------------------------------------------------------------- isolation forest


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """One isolation tree as node rows (node, feature, split, left, right, size)."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx)])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        cand = np.flatnonzero(hi > lo)
        if len(cand) == 0:
            return me
        f = int(rng.choice(cand))
        split = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < split]
        right = idx[sub[:, f] >= split]
        nodes[me][1], nodes[me][2] = f, split
        nodes[me][3] = build(left, depth + 1)
        nodes[me][4] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _path_lengths(x: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """Path length of every row of x through one tree (vectorised descent)."""
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    feat, split, left, right, size = (tree[:, 1].astype(np.int64), tree[:, 2],
                                      tree[:, 3].astype(np.int64), tree[:, 4].astype(np.int64),
                                      tree[:, 5])
    active = feat[node] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        n = node[rows]
        go_left = x[rows, feat[n]] < split[n]
        node[rows] = np.where(go_left, left[n], right[n])
        depth[rows] += 1
        active = feat[node] >= 0
    return depth + np.array([_c(s) for s in size[node]])


def isolation_forest(df: DataFrame, id_cols: list[str], features: list[str], trees: int = 100,
                     samples: int = 100, contamination: float = 0.01, seed: int = 42):
    """(forest node rows, rows with ``score`` and ``anomaly``).

    Each tree draws ``samples`` rows by ranking a hash of (row, tree, seed), so
    only about trees x samples rows are shuffled; trees are grown in parallel,
    one per group, with a generator seeded by (seed, tree). Every row is scored
    against all trees in its own task; the anomaly cut is an approximate quantile.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rowkey = F.xxhash64(*[F.col(c) for c in id_cols])
    n = df.count()
    if n == 0:
        return None, df.withColumn("score", F.lit(None).cast("double")).withColumn(
            "anomaly", F.lit(False))
    psi = min(samples, n)
    frac = min(1.0, 4.0 * psi / n + 1e-9)
    bucket = 1 << 30
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))
    member = F.filter(tree_ids, lambda t: F.pmod(F.xxhash64(rowkey, t, F.lit(seed)),
                                                 F.lit(bucket)) < F.lit(int(frac * bucket)))
    cand = df.select(*features, rowkey.alias("_rk"), F.explode(member).alias("tree"))
    cand = cand.withColumn("_h", F.xxhash64("_rk", "tree", F.lit(seed + 1)))
    w = Window.partitionBy("tree").orderBy("_h", "_rk")
    sample = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi)
    limit = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_h", "_rk"])
        rng = np.random.default_rng([seed, t])
        nodes = _grow(pdf[features].to_numpy(float), rng, limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", t)
        return out

    forest = sample.groupBy("tree").applyInPandas(
        grow, "tree int, node long, feature int, split double, left long, right long, size long")
    forest = forest.withColumn("psi", F.lit(psi).cast("int"))
    # Scored once: the cut and the returned rows read the same checkpoint.
    scored = score_forest(df, features, forest, trees * 2 * psi).checkpoint(eager=True)
    cut = scored.agg(F.percentile_approx("score", 1.0 - contamination, 100_000)).first()[0]
    return forest.withColumn("threshold", F.lit(cut).cast("double")), scored.withColumn(
        "anomaly", F.col("score") >= F.lit(cut))


def score_forest(df: DataFrame, features: list[str], forest: DataFrame,
                 max_nodes: int = 1_000_000) -> DataFrame:
    """Add the isolation score of every row from a forest's node rows.

    The forest is bounded model state (trees x at most 2 x samples nodes, checked),
    read once and shipped to each task; rows are scored where they lie.
    """
    nodes = forest.orderBy("tree", "node").collect()
    if len(nodes) > max_nodes:
        raise RuntimeError(f"isolation forest of {len(nodes)} nodes exceeds {max_nodes}")
    psi = int(nodes[0]["psi"]) if nodes else 1
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r.tree, []).append((r.node, r.feature, r.split, r.left, r.right, r.size))
    arrays = [np.array(v, dtype=float) for _, v in sorted(by_tree.items())]
    norm = _c(psi)

    def score(it):
        for pdf in it:
            x = pdf[features].to_numpy(float)
            if len(x) and arrays:
                mean = np.mean([_path_lengths(x, t) for t in arrays], axis=0)
            else:
                mean = np.zeros(len(x))
            yield pdf.assign(score=np.power(2.0, -mean / norm) if norm > 0 else 0.5)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
                       + ["score double"])
    return df.mapInPandas(score, schema)


# ---------------------------------------------------------------- DBSCAN

_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _cells(pts: DataFrame, features: list[str], eps: float) -> DataFrame:
    """Grid cell of side eps on at most three axes: the features themselves when there
    are at most three, else the first three principal components. A projection
    onto orthonormal axes never lengthens a distance, so all neighbours within eps
    lie in the 27 cells around a point's own."""
    if len(features) <= 3:
        axes = [F.col(f) for f in features] + [F.lit(0.0)] * (3 - len(features))
        return pts.select("*", *[F.floor(a / eps).cast("long").alias(f"_g{i}")
                                 for i, a in enumerate(axes)])
    if pts.limit(2).count() < 2:
        # A single point (or none) has no principal axes; one cell holds it.
        return pts.select("*", *[F.lit(0).cast("long").alias(f"_g{i}") for i in range(3)])
    vec = assemble(pts, features, "_v")
    pca = PCA(k=3, inputCol="_v", outputCol="_p").fit(vec)
    proj = pca.transform(vec).withColumn("_pa", vector_to_array("_p")).drop("_v", "_p")
    return proj.select(*pts.columns, *[F.floor(F.col("_pa")[i] / eps).cast("long").alias(f"_g{i}")
                                       for i in range(3)])


_G = ["_g0", "_g1", "_g2"]


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written into the shared folder and read back.

    Tables that are joined round after round need this: a checkpoint keeps the size that Spark
    estimated, estimates multiply with each join, and soon planning takes longer than the work.
    """
    path = work_dir(df.sparkSession, "clusters", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Largest cell plan that is shipped whole to every task instead of joined by a shuffle.
BROADCAST_CELLS = 1_000_000


def _offsets() -> Column:
    return F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])


def _around(points: DataFrame) -> DataFrame:
    """Each point once for every cell in which it may have neighbours, with that cell's numbers."""
    rest = [c for c in points.columns if c not in _G]
    return points.select(*rest, F.explode(_offsets()).alias("_o"), *_G).select(
        *rest, *[(F.col(g) + F.col("_o")[i]).alias(g) for i, g in enumerate(_G)])


def _small(plan: DataFrame) -> DataFrame:
    """A table of cells, to be shipped whole unless it is large."""
    plan = _stored(plan)
    return F.broadcast(plan) if plan.count() <= BROADCAST_CELLS else plan


def _block_plan(cells: DataFrame, block: int, queries: DataFrame | None = None) -> DataFrame:
    """Per occupied cell that ``queries`` visit (by default all points around it): into how many
    query parts (``_qp``) and member parts (``_mp``) they and its own points are cut, so that a
    group holds about ``block`` points of each.

    A dense cell (one behaviour shared by a large share of the rows) would
    otherwise be a single group of unbounded size. Cut into parts, every
    (query part, member part) pair is one group, and each pair of points is
    still compared exactly once.
    """
    queries = _around(cells) if queries is None else queries
    parts = lambda df, name: df.groupBy(*_G).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias(name))
    return parts(cells, "_mp").join(parts(queries, "_qp"), _G)


def _neighbourhoods(cells: DataFrame, extra: list[str], plan: DataFrame,
                    queries: DataFrame | None = None) -> DataFrame:
    """Rows of the groups (cell, query part, member part): the points of one member part of a cell
    and one part of the queries that visit it. Points of cells without visits aren't moved."""
    queries = _around(cells) if queries is None else queries
    keep = ["_id", *extra, *_G]
    part = lambda seed, parts: F.pmod(F.xxhash64("_id", F.lit(seed)), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    q = queries.join(plan, _G).select(*keep, part(1, "_qp").alias("_qs"), every("_mp").alias("_ms"),
                                      F.lit(True).alias("_q"))
    m = cells.join(plan, _G).select(*keep, every("_qp").alias("_qs"), part(2, "_mp").alias("_ms"),
                                    F.lit(False).alias("_q"))
    return q.unionByName(m)


def _within(xq: np.ndarray, xm: np.ndarray, eps2: float) -> np.ndarray:
    """(queries x members) booleans: squared Euclidean distance <= eps2.

    Distances come from one matrix product (|x|^2 + |y|^2 - 2 x.y); the pairs
    whose result lies within a rounding band around eps2 are recomputed from
    the differences, so the answer equals the direct formula's.
    """
    qn = (xq * xq).sum(axis=1)[:, None]
    mn = (xm * xm).sum(axis=1)[None, :]
    approx = qn + mn - 2.0 * (xq @ xm.T)
    band = 1e-9 * (qn + mn + eps2)
    near = approx <= eps2
    r, c = np.nonzero(np.abs(approx - eps2) <= band)
    if len(r):
        near[r, c] = ((xq[r] - xm[c]) ** 2).sum(axis=1) <= eps2
    return near


def _components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Connected components of nodes 0..n-1 under edges (src, dst): each node's label is
    the smallest node of its component. Min-label sweeps over all edges at once,
    each followed by pointer jumping, until no label changes."""
    lab = np.arange(n)
    if len(src) == 0:
        return lab
    while True:
        m = np.minimum(lab[src], lab[dst])
        new = lab.copy()
        np.minimum.at(new, src, m)
        np.minimum.at(new, dst, m)
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, lab):
            return lab
        lab = new


def _near(xq: np.ndarray, xm: np.ndarray, eps: float, step: int = 256):
    """(query positions, member positions, whether each pair lies within eps), by steps.

    Points whose distances from the origin differ by more than eps are no neighbours, so each
    step compares its queries with a range of the members only.
    """
    nq, nm = np.linalg.norm(xq, axis=1), np.linalg.norm(xm, axis=1)
    by_q, by_m = np.argsort(nq), np.argsort(nm)
    nm = nm[by_m]
    for s in range(0, len(xq), step):
        rows = by_q[s:s + step]
        low, high = nq[rows[0]], nq[rows[-1]]
        reach = eps + 1e-9 * (1.0 + high)
        members = by_m[np.searchsorted(nm, low - reach):np.searchsorted(nm, high + reach, "right")]
        if len(members):
            yield rows, members, _within(xq[rows], xm[members], eps * eps)


def _lowest(pairs: DataFrame) -> DataFrame:
    """(_l, _low): for each number in ``pairs`` (_from, _to), the smallest one that they lead to.

    Each round takes the smallest number around and then that one's own, so chains collapse in
    logarithmic rounds.
    """
    both = _stored(pairs.select("_from", "_to").unionByName(
        pairs.select(F.col("_to").alias("_from"), F.col("_from").alias("_to"))).distinct())
    low = _stored(both.groupBy("_from").agg(F.min("_to").alias("_m")).select(
        F.col("_from").alias("_l"), F.least("_from", "_m").alias("_low")))
    while True:
        around = both.join(low, F.col("_to") == F.col("_l")).groupBy("_from").agg(F.min("_low").alias("_m"))
        new = low.join(around, F.col("_l") == F.col("_from")).select(
            "_l", F.least("_low", "_m").alias("_m"), F.col("_low").alias("_old"))
        hop = new.select(F.col("_l").alias("_m"), F.col("_m").alias("_far"))
        new = _stored(new.join(hop, "_m").select("_l", F.least("_m", "_far").alias("_low"), "_old"))
        low = new.select("_l", "_low")
        if new.where("_low != _old").isEmpty():
            return low


SPEAKERS = 128  # cores of a part that find the parts of the same cluster around it


def dbscan(df: DataFrame, id_cols: list[str], features: list[str], eps: float = 0.9,
           min_pts: int = 10, block: int = 2048) -> DataFrame:
    """Density clustering with exact Euclidean neighbourhoods; adds ``label`` (clusters
    0, 1, ... in order of their smallest ``id_cols`` core, -1 noise) and ``is_core``.

    Where points lie close together, comparing all of them would take time with the square of
    their number, so most are settled by a part of their own cell:

    1. Each cell is cut into parts of about ``block`` points. A point with ``min_pts`` neighbours
       in its part is core, and cores linked there are one group. Only the few other points are
       counted against all points around them.
    2. A few cores of each part link its groups with those of the cells around it.
    3. What remains is to find links between cores of different groups, and the cores beside
       other points. Cores of the group that has most of a cell stay out of it there, unless the
       cell beside it belongs to another group; then the smaller of both is compared.

    Every link between different groups is found in step 3, so steps 1 and 2 save
    comparisons and never decide a result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Point ids follow the id order (range-partitioned numbering, no single-task window).
    base = dense_row_ids(df.select(*id_cols, *features), [F.col(c) for c in id_cols], "_id")
    base = _stored(base.withColumn("_id", F.col("_id") - 1))
    cells = _cells(base.select("_id", *features), features, eps)
    parts = _small(cells.groupBy(*_G).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).alias("_parts")))
    cells = cells.join(parts, _G).select(
        "_id", *features, *_G, F.pmod(F.xxhash64("_id"), F.col("_parts")).cast("int").alias("_part"))
    kinds = {f.name: f.dataType.simpleString() for f in cells.schema.fields}

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_id")
        x, ids = pdf[features].to_numpy(float), pdf["_id"].to_numpy(np.int64)
        near = np.zeros((len(x), len(x)), bool)
        for rows, members, found in _near(x, x, eps):
            near[np.ix_(rows, members)] = found
        sure = np.flatnonzero(near.sum(axis=1) >= min_pts)
        group, speaks = np.full(len(x), -1), np.zeros(len(x), bool)
        if len(sure):
            group[sure] = ids[sure][_components(len(sure), *np.nonzero(np.triu(near[np.ix_(sure, sure)])))]
            speaks[sure[::math.ceil(len(sure) / SPEAKERS)]] = True
        return pdf.assign(_group=group, _speaks=speaks)

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        q, m = pdf[pdf["_q"]], pdf[~pdf["_q"]]
        n = np.zeros(len(q), np.int64)
        for rows, _, found in _near(q[features].to_numpy(float), m[features].to_numpy(float), eps):
            n[rows] += found.sum(axis=1)
        return pd.DataFrame({"_id": q["_id"].to_numpy(), "_n": n})

    def touch(pdf: pd.DataFrame) -> pd.DataFrame:
        q, m = pdf[pdf["_q"]], pdf[~pdf["_q"]]
        source, at = np.unique(q["_group"].to_numpy(np.int64), return_inverse=True)
        target, to = np.unique(m["_group"].to_numpy(np.int64), return_inverse=True)
        hit = np.zeros((len(source), len(target)), bool)
        for rows, members, found in _near(q[features].to_numpy(float), m[features].to_numpy(float), eps):
            r, c = np.nonzero(found)
            hit[at[rows[r]], to[members[c]]] = True
        r, c = np.nonzero(hit & (source[:, None] != target))
        return pd.DataFrame({"_from": source[r], "_to": target[c]})

    def meet(queries: DataFrame, members: DataFrame, extra: list[str], work, schema: str) -> DataFrame:
        plan = _small(_block_plan(members, block, queries))
        return _neighbourhoods(members, extra, plan, queries).groupBy(*_G, "_qs", "_ms").applyInPandas(work, schema)

    def renamed(points: DataFrame, low: DataFrame) -> DataFrame:
        return points.join(low.withColumnRenamed("_l", "_group"), "_group", "left").withColumn(
            "_group", F.coalesce("_low", "_group")).drop("_low")

    settled = _stored(cells.groupBy(*_G, "_part").applyInPandas(
        settle, ", ".join(f"`{c}` {k}" for c, k in kinds.items()) + ", _group long, _speaks boolean"))
    unsure = settled.where("_group < 0")
    counts = meet(_around(unsure), settled, features, count, "_id long, _n long").groupBy("_id").agg(
        F.sum("_n").alias("_n"))
    late = unsure.join(counts, "_id").withColumn("_group", F.when(F.col("_n") >= min_pts, F.col("_id")).otherwise(-1))
    points = _stored(settled.where("_group >= 0").unionByName(late.drop("_n")))

    grouped, pairs = [*features, "_group"], "_from long, _to long"
    speakers = points.where("_speaks")
    first = meet(_around(speakers), speakers.where("_part = 0"), grouped, touch, pairs)
    cores = _stored(renamed(points.where("_group >= 0"), _lowest(first)))

    main = cores.groupBy(*_G, "_group").count().groupBy(*_G).agg(
        F.max_by("_group", F.struct("count", "_group")).alias("_main"), F.sum("count").alias("_size"))
    main = _small(main)
    placed = cores.join(main, _G)
    beside = _around(main.select(*_G, F.struct(*_G).alias("_home"), "_main", F.struct("_size", *_G).alias("_rank")))
    apart = beside.join(main.select(*_G, F.col("_main").alias("_other"), F.struct("_size", *_G).alias("_above")), _G)
    apart = _small(apart.where("_main != _other AND _rank < _above").select("_home", F.struct(*_G).alias("_cell")))
    whole = placed.where("_group = _main").withColumn("_home", F.struct(*_G)).drop(*_G).join(apart, "_home")
    # Points that aren't core go by a negative number of their own.
    others = points.where("_group < 0").withColumn("_group", -1 - F.col("_id"))
    visit = ["_id", *grouped]
    queries = _around(placed.where("_group != _main").select(*visit, *_G).unionByName(
        others.select(*visit, *_G))).unionByName(whole.select(*visit, "_cell.*"))
    found = _stored(meet(queries, cores, grouped, touch, pairs).distinct())

    low = _lowest(found.where("_from >= 0"))
    labels = _stored(renamed(cores.select("_id", "_group"), low))
    numbering = dense_row_ids(labels.select("_group").distinct(), [F.col("_group")], "label")
    numbering = _stored(numbering.withColumn("label", (F.col("label") - 1).cast("int")))
    border = renamed(found.where("_from < 0").select((-1 - F.col("_from")).alias("_id"), F.col("_to").alias("_group")), low)
    known = labels.join(numbering, "_group").select("_id", "label", F.lit(True).alias("is_core")).unionByName(
        border.join(numbering, "_group").groupBy("_id").agg(F.min("label").alias("label"), F.lit(False).alias("is_core")))
    return base.join(known, "_id", "left").select(
        *id_cols, *features, F.coalesce("label", F.lit(-1)).alias("label"),
        F.coalesce("is_core", F.lit(False)).alias("is_core"))
