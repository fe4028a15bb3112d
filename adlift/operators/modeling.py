"""Exposure models: label encoding, the feature matrix, a stratified split,
logistic regression and gradient-boosted trees, scoring, exact ROC AUC, the
classification report and feature importance.

The label is ad exposure, not purchase: every row is already a purchase.
Exposure depends on the purchase day, so calendar features carry the signal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.functions.rounding import round_even
from adlift.operators import boosting
from adlift.operators.boosting import BoostedTrees
from adlift.schemas import FEATURES
from adlift.session import shared_dir

#: Category codes beyond this number are joined by shuffling instead of a broadcast.
BROADCAST_CODES = 100_000
#: Training rows are dealt to at most this many partitions, which a driver can still schedule.
MOST_PARTITIONS = 10_000
#: Leading bits of a row's hash that say which range it is in; there are at most 2**16 counts per class.
SPLIT_BITS = 16

ENCODED = {"loyalty_tier": "loyalty_tier_enc", "product_category": "product_category_enc"}


def label_encoding(star_join: DataFrame, columns: tuple[str, ...] = ("loyalty_tier", "product_category")) -> DataFrame:
    """Codes 0..k-1 for each column's distinct values in character-code order.

    A NULL is the category 'None'; spelling variants are categories of their
    own. Fitted on all rows before any split. The per-column window runs
    over distinct values only.
    """
    frames = None
    for name in columns:
        counts = (star_join.select(F.coalesce(F.col(name).cast("string"), F.lit("None")).alias("value"))
                  .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("column_name", F.lit(name)))
        frames = counts if frames is None else frames.unionByName(counts)
    order = Window.partitionBy("column_name").orderBy("value")
    return frames.select("column_name", "value", (F.row_number().over(order) - 1).cast("int").alias("code"),
                         F.col("rows").cast("long"))


def exposure_features(star_join: DataFrame, encoding: DataFrame) -> DataFrame:
    """The eleven numeric features and the 0/1 exposure label.

    Rows with a NULL age, e-mail consent, quantity or base price are left
    out. Codes are plain integers, not categories.
    """
    rows = star_join.filter(F.col("age").isNotNull() & F.col("email_opt_in").isNotNull()
                            & F.col("quantity").isNotNull() & F.col("base_price").isNotNull())
    shared_dir(rows.sparkSession)
    encoding = encoding.checkpoint()
    small = encoding.count() <= BROADCAST_CODES
    for source, target in ENCODED.items():
        codes = encoding.filter(F.col("column_name") == source).select(
            F.col("value").alias(f"_{source}"), F.col("code").alias(target))
        # A few codes go to the feature rows; shuffling those by category would put them in a few tasks.
        codes = F.broadcast(codes) if small else codes
        rows = rows.withColumn(f"_{source}", F.coalesce(F.col(source).cast("string"), F.lit("None"))) \
                   .join(codes, f"_{source}", "left")
    return rows.select(
        "transaction_id",
        F.col("age").cast("int"),
        F.col("loyalty_tier_enc").cast("int"),
        F.col("email_opt_in").cast("int").alias("email_opt_in_int"),
        F.col("day_of_week").cast("int"),
        F.col("quarter").cast("int"),
        F.col("is_weekend").cast("int").alias("is_weekend_int"),
        F.col("month").cast("int"),
        F.col("product_category_enc").cast("int"),
        F.col("base_price").cast("double"),
        F.col("discount_pct").cast("double"),
        F.col("quantity").cast("int"),
        F.col("ad_exposed").cast("int").alias("label"),
    )


def _quotas(sizes: dict, test_size: float) -> dict:
    """Test rows per class: the whole part of its share, and the rest to the largest fractions."""
    exact = {label: size * test_size for label, size in sizes.items()}
    quotas = {label: math.floor(share) for label, share in exact.items()}
    extra = math.ceil(sum(sizes.values()) * test_size) - sum(quotas.values())
    for label in sorted(exact, key=lambda c: (quotas[c] - exact[c], c))[:extra]:
        quotas[label] += exact[label] > quotas[label]
    return quotas


def holdout(features: DataFrame, label: str = "label", key: str = "transaction_id",
            test_size: float = 0.2, seed: int = 42) -> Column:
    """Whether a row of ``features`` belongs to the test part of the exact, reproducible stratified split.

    In each class the rows with the smallest seeded hashes of their keys (ties
    by key) go to test, as many as its quota. Rows are only counted per range
    of hashes; the range that holds a class's last test row is found from those
    counts, and its rows alone are sorted. The result depends on the keys and
    the seed, not on partitioning.
    """
    kind, hashed = F.col(label).cast("int"), F.xxhash64(F.lit(seed), F.col(key))
    rows = features.select(key, kind.alias(label), hashed.alias("_h"))
    part = F.shiftright("_h", 64 - SPLIT_BITS)
    counts = rows.groupBy(label, part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy(label, "part").collect()
    sizes = {}
    for row in counts:
        sizes[row[label]] = sizes.get(row[label], 0) + row.n
    test = F.lit(False)
    for value, quota in _quotas(sizes, test_size).items():
        for row in (r for r in counts if r[label] == value):
            if quota <= row.n:
                break
            quota -= row.n
        if quota:
            near = rows.where((F.col(label) == value) & (part == row.part)).select("_h", key).orderBy("_h", key).limit(quota)
            last, last_key = near.agg(F.max(F.struct("_h", key)).alias("last")).select("last.*").first()
            below = (hashed < last) | (hashed == last) & (F.col(key) <= last_key)
            test = test | (kind == value) & below
    return F.coalesce(test, F.lit(False))


def stratified_split(features: DataFrame, label: str = "label", key: str = "transaction_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row's key, label and part, 'train' or 'test'; see :func:`holdout`."""
    test = holdout(features, label, key, test_size, seed)
    return features.select(key, F.col(label).cast("int").alias(label), F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def canonical_layout(df: DataFrame, key: str = "transaction_id", rows_per_partition: int = 1_000_000) -> DataFrame:
    """Hash-partition on the key and sort within partitions.

    The same rows then always give the same partitions in the same order. The
    partition count follows the row count (about ``rows_per_partition`` rows
    each), not a session setting, so it is the same wherever the rows come from.
    """
    n = min(MOST_PARTITIONS, max(1, -(-df.count() // rows_per_partition)))
    return df.repartition(n, key).sortWithinPartitions(key)


@dataclass
class LogisticModel:
    """Coefficients in model feature order, and the intercept."""

    coefficients: np.ndarray
    intercept: float


def _logistic_sums(train: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss, its slope and its curvature at ``weights``, the intercept last, summed over the rows."""
    k = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            *columns, label = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.stack([*columns, np.ones(len(label))])
            z = weights @ x
            chance = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            total[0] += np.sum(np.logaddexp(0, z) - label * z)
            total[1:k + 1] += x @ (chance - label)
            total[k + 1:] += ((x * (chance * (1 - chance))) @ x.T).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    rows = train.select(*[F.col(c).cast("double").alias(c) for c in [*FEATURES, "label"]])
    total = np.sum([r.sums for r in rows.mapInArrow(add, "sums array<double>").collect()], axis=0)
    return total[0], total[1:k + 1], total[k + 1:].reshape(k, k)


def fit_logistic(train: DataFrame, max_iter: int = 1000, tol: float = 1e-10) -> LogisticModel:
    """L2-penalised logistic regression on unscaled features.

    Minimises 0.5 |w|^2 + C * sum(log loss) with C = 1 and a free intercept by
    Newton steps. Each step is one pass over the rows, and few are needed
    however differently the features are scaled. Rows of one label only give
    an infinite intercept.
    """
    weights = np.zeros(len(FEATURES) + 1)
    n, ones = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, n):
        return LogisticModel(weights[:-1], math.inf if ones else -math.inf)
    weights[-1] = math.log(ones / (n - ones))
    penalty = np.append(np.ones(len(FEATURES)), 0.0)

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _logistic_sums(train, w)
        return loss + 0.5 * np.sum(penalty * w * w), slope + penalty * w, curve + np.diag(penalty)

    loss, slope, curve = at(weights)
    for _ in range(max_iter):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        # Half of slope * step is what the step can still gain.
        if slope @ step <= tol * tol * n:
            break
        new = at(weights - step)
        while new[0] > loss * (1 + 1e-12) and np.abs(step).max() > tol:
            step = step / 2
            new = at(weights - step)
        weights, (loss, slope, curve) = weights - step, new
    # The last digits depend on the order in which rows are added.
    weights = np.array([float(f"{w:.10g}") for w in weights])
    return LogisticModel(weights[:-1], float(weights[-1]))


def fit_boosted(train: DataFrame, trees: int = 100, depth: int = 4, rate: float = 0.1) -> BoostedTrees:
    """Gradient-boosted trees with log loss."""
    return boosting.fit(train, FEATURES, trees=trees, depth=depth, rate=rate)


def logistic_terms(model: LogisticModel) -> list[tuple[str, float]]:
    """(term, coefficient) pairs: the eleven features, then the intercept."""
    return list(zip(FEATURES, model.coefficients.tolist())) + [("intercept", float(model.intercept))]


def logistic_coefficients(spark, model: LogisticModel) -> DataFrame:
    """The fitted logistic coefficients as a table (twelve rows)."""
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(logistic_terms(model), schema)


def score(features: DataFrame, logistic: LogisticModel | None = None,
          boosted: BoostedTrees | None = None) -> DataFrame:
    """Append ``lr_pred_prob`` and/or ``gb_pred_prob`` (unrounded) and classes at 0.5.

    The logistic probability is computed from the fitted coefficients as a
    column expression, 1 / (1 + exp(-(b + w.x))), so it stays in the JVM and
    agrees with the coefficients exactly.
    """
    out = features
    if logistic is not None:
        terms = logistic_terms(logistic)
        margin = F.lit(terms[-1][1])
        for name, weight in terms[:-1]:
            margin = margin + F.col(name).cast("double") * F.lit(weight)
        out = out.withColumn("lr_pred_prob", 1.0 / (1.0 + F.exp(-margin))) \
                 .withColumn("lr_predicted", (F.col("lr_pred_prob") > 0.5).cast("int"))
    if boosted is not None:
        out = out.withColumn("gb_pred_prob", boosted.probability()) \
                 .withColumn("gb_predicted", (F.col("gb_pred_prob") > 0.5).cast("int"))
    return out


def exact_auc(scored: DataFrame, score_col: str, label_col: str = "label",
              by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half, per ``by`` group.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2),
    divided by P * N. Rows are first grouped by score, then the grouped
    scores are range-partitioned by (group, score); per-partition negative
    totals (one row per partition) give the running offsets, so no window
    ever spans the whole table in one task. The range-partitioned scores are
    checkpointed, so the totals and the rows see the same partitions. NULL
    when a class is absent.
    """
    by = by or []
    grouped = scored.groupBy(*by, score_col).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).alias("_neg"))
    shared_dir(scored.sparkSession)
    ranged = grouped.repartitionByRange(*[F.col(c) for c in by], F.col(score_col)) \
        .withColumn("_part", F.spark_partition_id()).checkpoint()
    part_neg = ranged.groupBy(*by, "_part").agg(F.sum("_neg").alias("_part_neg"))
    offsets = part_neg.withColumn(
        "_offset", F.coalesce(F.sum("_part_neg").over(
            Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .drop("_part_neg")
    within = Window.partitionBy(*by, "_part").orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    cumulative = ranged.withColumn("_below", F.coalesce(F.sum("_neg").over(within), F.lit(0))) \
        .join(F.broadcast(offsets), [*by, "_part"])
    contrib = F.col("_pos") * (F.col("_offset") + F.col("_below") + F.col("_neg") / 2.0)
    totals = cumulative.groupBy(*by).agg(F.sum(contrib).alias("_area"), F.sum("_pos").alias("_p"),
                                         F.sum("_neg").alias("_n"))
    return totals.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                     F.col("_area") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"))


def feature_auc_screen(features: DataFrame) -> DataFrame:
    """Exact single-feature AUC for each of the eleven features, in feature order."""
    long = features.select("label", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(name).alias("feature"), F.col(name).cast("double").alias("_value"))
        for i, name in enumerate(FEATURES)])).alias("_f")).select("label", "_f.*")
    auc = exact_auc(long, "_value", "label", by=["_i", "feature"])
    return auc.orderBy("_i").select("feature", "auc")


def classification_report(predictions: DataFrame, models: dict[str, tuple[str, str]]) -> DataFrame:
    """Precision, recall, F1 and support per class and model, with averages.

    ``models`` maps a model name to its (predicted class column, label
    column). Undefined ratios are 0. The confusion counts are aggregated
    once; everything after works on at most four cells per model.
    """
    frames = None
    order: list[str] = []
    for model_name, (pred_col, label_col) in models.items():
        cells = predictions.groupBy(F.col(label_col).alias("_y"), F.col(pred_col).alias("_p")) \
            .agg(F.count(F.lit(1)).alias("_c"))
        c = cells.agg(*[F.coalesce(F.sum(F.when((F.col("_y") == y) & (F.col("_p") == p), F.col("_c"))), F.lit(0))
                        .alias(f"_{y}{p}") for y in (0, 1) for p in (0, 1)])
        total = F.col("_00") + F.col("_01") + F.col("_10") + F.col("_11")

        def ratio(num, den):
            return F.when(den > 0, num / den).otherwise(F.lit(0.0))

        def f1(p, r):
            return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

        p0, r0 = ratio(F.col("_00"), F.col("_00") + F.col("_10")), ratio(F.col("_00"), F.col("_00") + F.col("_01"))
        p1, r1 = ratio(F.col("_11"), F.col("_11") + F.col("_01")), ratio(F.col("_11"), F.col("_11") + F.col("_10"))
        s0, s1 = F.col("_00") + F.col("_01"), F.col("_10") + F.col("_11")
        metrics = c.select(p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                           p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                           ratio(F.col("_00") + F.col("_11"), total).alias("acc"), total.alias("n"))
        def entry(order, name, precision, recall, f1_value, support):
            return F.struct(F.lit(order).alias("_o"), F.lit(name).alias("label"),
                            precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                            f1_value.cast("double").alias("f1"), support.cast("long").alias("support"))

        n_rows = F.col("n")

        def weighted(a, b):
            return F.when(n_rows > 0, (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / n_rows).otherwise(0.0)

        none = F.lit(None).cast("double")
        rows = F.array(
            entry(0, "organic", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
            entry(1, "ad_exposed", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
            entry(2, "accuracy", none, none, F.col("acc"), n_rows),
            entry(3, "macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                  (F.col("f0") + F.col("f1")) / 2, n_rows),
            entry(4, "weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n_rows))
        out = metrics.select(F.explode(rows).alias("_r")).select(
            F.lit(model_name).alias("model"), "_r.label", "_r.precision", "_r.recall", "_r.f1",
            "_r.support", (F.lit(len(order)) * 10 + F.col("_r._o")).alias("_order"))
        order.append(model_name)
        frames = out if frames is None else frames.unionByName(out)
    return frames.orderBy("_order").drop("_order")


def feature_importance(spark, model: BoostedTrees) -> DataFrame:
    """Impurity importance of each feature in the boosted model, highest first."""
    values = model.reductions.tolist()
    total = sum(values) or 1.0
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    rows = [(name, float(v) / total) for name, v in zip(FEATURES, values)]
    return spark.createDataFrame(rows, schema).orderBy(F.col("importance").desc(), F.col("feature"))


def model_results(test_scored: DataFrame) -> DataFrame:
    """Holdout rows: features, actual label, both probabilities (4 places) and the boosted class."""
    return test_scored.select(
        *FEATURES, F.col("label").alias("actual"),
        round_even("lr_pred_prob", 4).alias("lr_pred_prob"),
        round_even("gb_pred_prob", 4).alias("gb_pred_prob"),
        F.col("gb_predicted").cast("int"))


def model_comparison(test_scored: DataFrame) -> DataFrame:
    """Exact holdout AUC of each model, rounded half-even to 4 places."""
    long = test_scored.select("label", F.explode(F.array(
        F.struct(F.lit(0).alias("_i"), F.lit("Logistic Regression").alias("model"), F.col("lr_pred_prob").alias("_s")),
        F.struct(F.lit(1).alias("_i"), F.lit("Gradient Boosting").alias("model"),
                 F.col("gb_pred_prob").alias("_s")))).alias("_m")).select("label", "_m.*")
    return exact_auc(long, "_s", "label", by=["_i", "model"]).orderBy("_i") \
        .select("model", round_even("auc", 4).alias("auc"))


@dataclass
class ExposureModels:
    """Both models, each fitted on the training rows when it is first asked for."""

    features: DataFrame
    test: Column

    @classmethod
    def fit(cls, features: DataFrame, seed: int = 42) -> "ExposureModels":
        """Models for the training part of ``features``, which is read once per pass and should be stored."""
        return cls(features, holdout(features, seed=seed))

    @property
    def training_rows(self) -> DataFrame:
        return self.features.where(~self.test)

    @cached_property
    def logistic(self) -> LogisticModel:
        train = self.training_rows.select(*FEATURES, "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_logistic(train)
        finally:
            train.unpersist()

    @cached_property
    def boosted(self) -> BoostedTrees:
        return fit_boosted(self.training_rows)

    def test_rows(self) -> DataFrame:
        """Feature rows of the holdout part."""
        return self.features.where(self.test)

    def scored_test(self) -> DataFrame:
        """Holdout rows with both models' probabilities and classes."""
        return score(self.test_rows(), self.logistic, self.boosted)

    def scored_all(self) -> DataFrame:
        """Every feature row with both models' probabilities and classes."""
        return score(self.features, self.logistic, self.boosted)


def backtest_quarter(features: DataFrame, quarter: int, trees: int = 100) -> DataFrame:
    """Score one quarter's rows with models fitted on all earlier quarters.

    Returns ``transaction_id``, ``quarter``, ``label`` and both probabilities,
    which are NULL if the earlier rows don't have both labels. Later rows never
    reach a fit.
    """
    test = features.where(F.col("quarter") == quarter)
    train = features.where(F.col("quarter") < quarter).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.select("label").distinct().count() == 2:
            scored = score(test, fit_logistic(train), fit_boosted(train, trees=trees))
        else:
            scored = test.withColumns({c: F.lit(None).cast("double") for c in ("lr_pred_prob", "gb_pred_prob")})
    finally:
        train.unpersist()
    return scored.select("transaction_id", "quarter", "label", "lr_pred_prob", "gb_pred_prob")


def backtest_report(features: DataFrame, scored: DataFrame, quarters: tuple[int, ...]) -> DataFrame:
    """Rows and exact AUC per tested quarter and model; no AUC where either label is missing."""
    models = [F.struct(F.lit(name).alias("model"), F.col(c).alias("_s"))
              for name, c in (("Logistic Regression", "lr_pred_prob"), ("Gradient Boosting", "gb_pred_prob"))]
    auc = exact_auc(scored.where("lr_pred_prob is not null").select("quarter", "label", F.inline(F.array(*models))), "_s", by=["quarter", "model"])
    q = F.col("quarter")
    sizes = features.agg(F.array(*[F.struct(F.lit(x).alias("quarter"), F.count_if(q < x).alias("train_rows"), F.count_if(q == x).alias("test_rows"))
                                   for x in quarters]).alias("_sizes"))
    counts = sizes.select(F.inline("_sizes"))
    names = F.explode(F.array(F.lit("Logistic Regression"), F.lit("Gradient Boosting")))
    return (counts.withColumn("model", names).join(auc, ["quarter", "model"], "left").orderBy("quarter", F.desc("model"))
            .select(F.col("quarter").cast("int").alias("test_quarter"), "model", "train_rows", "test_rows", "auc"))
