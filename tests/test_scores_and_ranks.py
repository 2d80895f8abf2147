import itertools
import random

import pytest

from circadia.functions.ordinal import apply_thresholds, integer_confidence, round_to_class, threshold_margin
from circadia.operators import ensemble, explore, metrics
from circadia.operators.folds import class_weights, stratified_folds


def _kappa(y, c):
    """Quadratic weighted kappa over the classes present in either list, from the confusion matrix."""
    classes = sorted(set(y) | set(c))
    k = len(classes)
    if k < 2:
        return None
    pos = {v: i for i, v in enumerate(classes)}
    n = len(y)
    o = [[0] * k for _ in range(k)]
    for a, b in zip(y, c):
        o[pos[a]][pos[b]] += 1
    rows = [sum(r) for r in o]
    cols = [sum(o[i][j] for i in range(k)) for j in range(k)]
    num = sum((i - j) ** 2 * o[i][j] for i in range(k) for j in range(k))
    den = sum((i - j) ** 2 * rows[i] * cols[j] / n for i in range(k) for j in range(k))
    return None if den == 0 else 1 - num / den


def _cls(p, t):
    return 0 if p < t[0] else 1 if p < t[1] else 2 if p < t[2] else 3


def test_kappa_perfect_and_reversed(spark):
    df = spark.createDataFrame([(0, 0, 3), (1, 1, 2), (2, 2, 1), (3, 3, 0)], "y int, same int, rev int")
    assert metrics.quadratic_kappa(df, "y", "same").collect()[0].qwk == pytest.approx(1.0)
    assert metrics.quadratic_kappa(df, "y", "rev").collect()[0].qwk == pytest.approx(-1.0)


def test_kappa_matches_confusion_definition_with_gaps(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([0, 1, 3]), rng.choice([0, 2, 3])) for g in range(3) for _ in range(40)]
    df = spark.createDataFrame(rows, "g int, y int, c int")
    got = {r.g: r.qwk for r in metrics.quadratic_kappa(df, "y", "c", ["g"]).collect()}
    for g in range(3):
        ys = [r[1] for r in rows if r[0] == g]
        cs = [r[2] for r in rows if r[0] == g]
        assert got[g] == pytest.approx(_kappa(ys, cs), abs=1e-12)


def test_confusion_matrix_includes_zero_cells(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (2, 2)], "y int, c int")
    cm = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(df, "y", "c").collect()}
    assert cm == {(0, 0): 1, (0, 2): 1, (2, 0): 0, (2, 2): 1}


def test_fit_thresholds_beats_every_grid_triple(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        y = rng.choice([0, 0, 0, 1, 1, 2, 3])
        rows.append((float(y), round(0.6 * y + rng.uniform(-0.4, 0.9), 2)))
    df = spark.createDataFrame(rows, "y double, p double")
    got = metrics.fit_thresholds(df, "y", "p").collect()[0]
    ys = [int(r[0]) for r in rows]
    # brute force over every sorted triple of the grid 0, 0.05, ..., 3 (unsorted triples add nothing new)
    best = -9.0
    for a, b, c in itertools.combinations_with_replacement(range(61), 3):
        k = _kappa(ys, [_cls(p, (a / 20, b / 20, c / 20)) for _, p in rows])
        if k is not None and k > best:
            best = k
    recomputed = _kappa(ys, [_cls(p, (got.t1, got.t2, got.t3)) for _, p in rows])
    assert got.qwk == pytest.approx(recomputed, abs=1e-9)
    assert got.qwk >= best - 1e-9
    assert got.qwk >= got.default_qwk - 1e-12
    assert got.default_qwk == pytest.approx(_kappa(ys, [_cls(p, (0.5, 1.5, 2.5)) for _, p in rows]), abs=1e-12)


def test_class_rules(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (None,), (float("nan"),)], "p double")
    out = df.select(apply_thresholds("p").alias("x3"), round_to_class("p").alias("x4")).collect()
    assert [r.x3 for r in out] == [1, 2, 3, None, 3]
    assert [r.x4 for r in out[:4]] == [0, 2, 2, None]
    conf = df.select(integer_confidence("p").alias("c"), threshold_margin("p").alias("m")).collect()
    assert [r.c for r in conf[:3]] == [0.0, 0.0, 0.0] and conf[0].m == 0.0


def test_meta_features_chained_and_independent(spark):
    df = spark.createDataFrame([(2.0, 2.0, 2.0)], "a double, b double, c double")
    ch = ensemble.meta_features(df, ["a", "b", "c"]).collect()[0]
    ind = ensemble.meta_features(df, ["a", "b", "c"], "independent").collect()[0]
    assert (ch["mean"], ch["std"], ch["min"], ch["max"]) == (2.0, 0.0, 0.0, 2.0)
    assert ind["min"] == 2.0


def test_fold_blend_weights(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0)], "id string, f1 double, f2 double")
    out = ensemble.weighted_fold_blend(df, {"m": ["f1", "f2"]}, {("m", 1): -0.2, ("m", 2): 0.4}).collect()[0]
    assert out.m == pytest.approx(3.0)
    out = ensemble.weighted_fold_blend(df, {"m": ["f1", "f2"]}, {("m", 1): -0.2, ("m", 2): 0.0}).collect()[0]
    assert out.m == pytest.approx(2.0)


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in range(5)], "x double, sii double")
    out = explore.binned_target_profile(df, ["x"], bins=4, max_distinct=1).orderBy("bin").collect()
    assert [(r.bin, r.rows) for r in out] == [(0, 2), (1, 1), (2, 1), (3, 1)]


def test_trend_constant_feature(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0)], "x double, sii double")
    r = explore.univariate_trend(df, ["x"]).collect()[0]
    assert r.slope == 0.0 and r.intercept == 1.0


def test_stratified_folds_balanced_and_stable(spark):
    rows = [(f"{i:08x}", float(i % 4 if i % 9 else 3)) for i in range(997)]
    df = spark.createDataFrame(rows, "id string, sii double")
    a = stratified_folds(df, "sii", buckets=8)
    b = stratified_folds(df.repartition(7), "sii", buckets=8)
    fa = {r.id: r.fold for r in a.collect()}
    assert fa == {r.id: r.fold for r in b.collect()} and len(fa) == 997
    counts = a.groupBy("sii", "fold").count().collect()
    for c in {r.sii for r in counts}:
        sizes = [r["count"] for r in counts if r.sii == c]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_class_weights_formula(spark):
    rows = [("a", 0.0, 1), ("b", 0.0, 2), ("c", 1.0, 1), ("d", 0.0, 3)]
    df = spark.createDataFrame(rows, "id string, sii double, fold int")
    w = {(r.fold, r.sii): (r.rows, r.weight) for r in class_weights(df, "sii", "fold", k=3).collect()}
    # fold 1 trains on b, d (class 0 only): C = 1, weight 1
    assert w[(1, 0)] == (2, 1.0)
    # fold 2 trains on a, c, d: n = 3, C = 2, class 0 has 2 rows, class 1 has 1
    assert w[(2, 0)] == (2, pytest.approx((3 / 4) ** 0.5)) and w[(2, 1)] == (1, pytest.approx((3 / 2) ** 0.5))


def test_soft_vote_lowest_class_on_ties(spark):
    df = spark.createDataFrame([("a", 0.4, 0.4, 0.1, 0.1)], "id string, a0 double, a1 double, a2 double, a3 double")
    r = ensemble.soft_vote(df, [["a0", "a1", "a2", "a3"]]).collect()[0]
    assert r.cls == 0 and r.p0 + r.p1 + r.p2 + r.p3 == pytest.approx(1.0)


def test_fold_mean_std_skips_missing(spark):
    df = spark.createDataFrame([("a", 1.0, None, 3.0)], "id string, f1 double, f2 double, f3 double")
    r = ensemble.fold_mean_std(df, ["f1", "f2", "f3"]).collect()[0]
    assert r.sii_raw == 2.0 and r.sii_std == 1.0
