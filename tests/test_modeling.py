"""Exposure models: the split is exact, the logistic fit reaches the penalised
optimum, scores follow the coefficients, and boosting finds planted signal."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlift.operators import boosting
from adlift.operators import modeling as mdl
from adlift.schemas import FEATURES


def _features(spark, n=2000, signal=True):
    rows = []
    for i in range(n):
        month = 1 + (i * 7) % 12
        label = int(month in (6, 7, 8, 11)) if signal else int((i * 13) % 5 < 2)
        if (i * 31) % 10 == 0:
            label = 1 - label
        rows.append((f"T{i:06d}", 18 + (i * 7) % 53, (i * 3) % 4, i % 2, (i * 5) % 7, (month - 1) // 3 + 1,
                     int((i * 5) % 7 >= 5), month, (i * 11) % 6, 5.0 + (i * 37) % 495, [0.0, 0.05, 0.1][i % 3],
                     1 + (i % 4), label))
    cols = ["transaction_id", *FEATURES, "label"]
    return spark.createDataFrame(rows, cols)


def _newton(x, y, iters=50):
    """Minimise 0.5 |w|^2 + sum(log loss) with a free intercept (last column)."""
    n, k = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(k + 1)
    penalty = np.eye(k + 1)
    penalty[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + penalty @ w
        hess = (xa * (p * (1 - p))[:, None]).T @ xa + penalty
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_stratified_split_quotas(spark):
    feats = _features(spark, n=1003)
    split = mdl.stratified_split(feats)
    rows = split.collect()
    assert len(rows) == 1003 and len({r.transaction_id for r in rows}) == 1003
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * 1003)
    for label in (0, 1):
        m = sum(r.label == label for r in rows)
        t = sum(r.label == label for r in test)
        assert math.floor(0.2 * m) <= t <= math.ceil(0.2 * m)


def test_stratified_split_ignores_partitioning(spark):
    feats = _features(spark, n=500)
    a = {r.transaction_id: r.split for r in mdl.stratified_split(feats.repartition(1)).collect()}
    b = {r.transaction_id: r.split for r in mdl.stratified_split(feats.repartition(7)).collect()}
    assert a == b


def test_logistic_fit_reaches_penalised_optimum(spark):
    feats = _features(spark, n=1500)
    model = mdl.fit_logistic(feats)
    pdf = feats.toPandas()
    w = _newton(pdf[FEATURES].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float))
    got = np.array([c for _, c in mdl.logistic_terms(model)])
    assert np.all((np.abs(got - w) <= 1e-3 * np.abs(w)) | (np.abs(got - w) <= 1e-6)), (got, w)


def test_scores_follow_coefficients(spark):
    feats = _features(spark, n=400)
    model = mdl.fit_logistic(feats)
    scored = mdl.score(feats, logistic=model).toPandas()
    terms = dict(mdl.logistic_terms(model))
    margin = terms["intercept"] + sum(scored[f].astype(float) * terms[f] for f in FEATURES)
    assert np.allclose(scored["lr_pred_prob"], 1 / (1 + np.exp(-margin)), atol=1e-12)


def test_boosting_finds_planted_signal(spark):
    feats = _features(spark, n=2000)
    split = mdl.stratified_split(feats)
    rows = feats.join(split.select("transaction_id", "split"), "transaction_id")
    model = mdl.fit_boosted(rows.filter(F.col("split") == "train"), trees=20)
    scored = mdl.score(rows.filter(F.col("split") == "test"), boosted=model)
    auc = mdl.exact_auc(scored, "gb_pred_prob").collect()[0].auc
    assert auc > 0.8
    importance = mdl.feature_importance(spark, model).collect()
    assert importance[0].feature in ("month", "quarter")
    assert sum(r.importance for r in importance) == pytest.approx(1.0)


def test_feature_auc_screen_reverses(spark):
    feats = _features(spark, n=600)
    auc = {r.feature: r.auc for r in mdl.feature_auc_screen(feats).collect()}
    flipped = {r.feature: r.auc for r in mdl.feature_auc_screen(
        feats.withColumn("age", -F.col("age"))).collect()}
    assert list(auc) == FEATURES
    assert flipped["age"] == pytest.approx(1 - auc["age"])


def test_boosted_fit_ignores_input_layout(spark):
    feats = _features(spark, n=1200)
    a = mdl.fit_boosted(mdl.canonical_layout(feats.repartition(1)), trees=5)
    b = mdl.fit_boosted(mdl.canonical_layout(feats.repartition(6)), trees=5)
    pa = [r.gb_pred_prob for r in mdl.score(feats, boosted=a).orderBy("transaction_id").collect()]
    pb = [r.gb_pred_prob for r in mdl.score(feats, boosted=b).orderBy("transaction_id").collect()]
    assert pa == pb


def test_models_on_the_extracts(spark, data_root):
    """Holdout AUC of the boosted model clears 0.60 on a realistic extract, and
    the reported AUCs equal the exact AUC of the scores."""
    from adlift.plans import reports

    data_dir = f"{data_root}/sf0.01"
    comparison = {r.model: r.auc for r in reports.model_comparison(spark, data_dir).collect()}
    assert comparison["Gradient Boosting"] >= 0.60
    scored = reports.exposure_boosted_fit(spark, data_dir)
    exact = mdl.exact_auc(scored, "gb_pred_prob", "label").collect()[0].auc
    assert round(exact, 4) == comparison["Gradient Boosting"]
    importance = [r.feature for r in reports.feature_importance(spark, data_dir).collect()]
    assert importance[0] in ("month", "day_of_week", "quarter")


def test_scoring_ignores_partitioning(spark):
    feats = _features(spark, n=800)
    lr = mdl.fit_logistic(feats)
    gb = mdl.fit_boosted(mdl.canonical_layout(feats), trees=5)
    cols = ["transaction_id", "lr_pred_prob", "gb_pred_prob", "lr_predicted", "gb_predicted"]
    one = sorted(map(tuple, mdl.score(feats.repartition(1), lr, gb).select(cols).collect()))
    many = sorted(map(tuple, mdl.score(feats.repartition(5), lr, gb).select(cols).collect()))
    assert one == many
    assert all(0.0 <= r[1] <= 1.0 and 0.0 <= r[2] <= 1.0 for r in one)


def test_boosted_fit_finds_the_best_split_in_any_layout(spark):
    """Equal rows in another layout give the same trees, whose first split explains most of all."""
    feats = _features(spark, n=3000)
    one, many = (mdl.fit_boosted(feats.repartition(n), trees=3) for n in (1, 5))
    assert [t.levels for t in one.trees] == [t.levels for t in many.trees]
    assert all((a.leaves == b.leaves).all() for a, b in zip(one.trees, many.trees))
    first = one.trees[0]
    feature, last = first.levels[0][0]
    pdf = feats.toPandas()
    labels = 2 * pdf["label"] - 1

    def explained(name, cut):
        right = pdf[name] > cut
        return sum(labels[side].sum() ** 2 / side.sum() for side in (right, ~right))

    best = max(explained(name, cut) for name, cuts in zip(FEATURES, one.thresholds) for cut in cuts)
    assert explained(FEATURES[feature], one.thresholds[feature][last]) == pytest.approx(best)


@pytest.mark.parametrize("depth", [1, 4, 5])
def test_looked_up_leaves_are_those_reached_split_by_split(depth):
    rng = np.random.default_rng(depth)
    thresholds = [np.arange(n) + 0.5 for n in (31, 9, 30, 0, 12, 31)]
    coder = boosting.Coder(thresholds)
    assert len(coder.groups) > 1
    # A node without a split names a bin that no row is beyond.
    levels = [[(int(rng.integers(6)), int(rng.choice([2, 5, 9, boosting.BINS]))) for _ in range(1 << level)] for level in range(depth)]
    columns = [rng.integers(0, len(cuts) + 1, 500).astype("float64") for cuts in thresholds]
    found = boosting._nodes(coder.codes(columns).astype("intp"), coder.turns(levels), depth)
    for row, node in enumerate(found):
        at = 0
        for level in levels:
            feature, last = level[at]
            at = 2 * at + int(columns[feature][row] > last)
        assert node == at


def test_every_core_gets_as_many_blocks_of_training_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = 2 * cores * boosting.BLOCK
    train = spark.range(0, rows, 1, 1).select((F.col("id") % 7).alias("age"), (F.col("id") % 2).alias("label"))
    thresholds, counted = boosting._thresholds(train, ["age"])
    assert counted == rows
    blocks = boosting._blocks(train, ["age"], "label", boosting.Coder(thresholds), counted)
    held = blocks.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(held) == cores and max(held) - min(held) <= 1


def test_trees_too_deep_to_look_up_are_refused(spark):
    with pytest.raises(ValueError, match="at most 6 levels"):
        mdl.fit_boosted(_features(spark, n=10), depth=7)
