"""Report history, standard spelling, audiences and the backtest. All rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adlift import schemas
from adlift.functions.ranking import count_below
from adlift.operators import audiences, lift, modeling, standards
from adlift.plans import reports
from adlift.sources.raw import RawTables
from adlift.sources.tables import append_once

from fixtures import campaign, product, purchase, shopper, write_raw


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_is_the_same_in_any_order(spark, data_root, tmp_path):
    data_dir, dates = f"{data_root}/odd", reports.REPORT_DATES
    together = _rows(reports.campaign_report_history(spark, data_dir))
    path = f"{tmp_path}/history"
    for some in ([dates[7]], dates[3:9], [dates[7]], dates):
        out = reports.campaign_report_history(spark, data_dir, some, path)
    assert _rows(out) == together and spark.read.parquet(path).count() == len(together)


def test_stored_dates_never_change(spark, tmp_path):
    first = spark.createDataFrame([(dt.date(2024, 2, 1), 1), (dt.date(2024, 2, 1), 2)], "report_date date, n int")
    later = spark.createDataFrame([(dt.date(2024, 2, 1), 9), (dt.date(2024, 1, 1), 3)], "report_date date, n int")
    append_once(first, f"{tmp_path}/t", "report_date")
    for _ in range(2):
        stored = append_once(later, f"{tmp_path}/t", "report_date")
    assert _rows(stored) == [(dt.date(2024, 1, 1), 3), (dt.date(2024, 2, 1), 1), (dt.date(2024, 2, 1), 2)]
    assert stored.dtypes == first.dtypes


def test_second_standardisation_changes_nothing(spark, data_root):
    raw = RawTables.read(spark, f"{data_root}/odd").as_dict()
    once = standards.standardise(raw, standards.unknown_ids(raw))
    for name, table in once.items():
        assert table.count() == raw[name].count() and table.columns == raw[name].columns
    report = standards.standardisation_report(once, standards.unknown_ids(once)).collect()
    assert len(report) == 9 and not any(r.repaired_rows for r in report)


def test_ids_are_repaired_only_if_one_fits(spark, tmp_path):
    folder = write_raw(spark, tmp_path, [shopper("C1"), shopper("C2"), shopper("c2"), shopper("C1")], [product("P1")],
                       [campaign("CAM1", "A", "search", "Home-and_GARDEN ", 1)],
                       [purchase("T1", " c1", 1, " cam1", "p1 "), purchase("T2", "C2 ", 1, "CAM9", "P1"), purchase("T3", None, 1)])
    raw = RawTables.read(spark, folder).as_dict()
    fixed = standards.standardise(raw, standards.unknown_ids(raw))
    assert _rows(fixed["purchases"].select("transaction_id", "customer_id", "product_id", "campaign_id")) == [
        ("T1", "C1", "P1", "CAM1"), ("T2", "C2 ", "P1", "CAM9"), ("T3", None, "P000000001", None)]
    assert fixed["campaigns"].first().target_category == "Home & Garden"


def test_overlap_counts_every_pair_of_every_customer(spark):
    dice = random.Random(1)
    reached = {c: set(dice.sample(range(12), dice.randrange(1, 5))) for c in range(200)} | {"all": set(range(12))}
    pairs = spark.createDataFrame([(str(c), f"CAM{x:03d}") for c, s in reached.items() for x in s], "customer_id string, campaign_id string")
    both = Counter(p for s in reached.values() for p in itertools.combinations(sorted(s), 2))
    one = Counter(x for s in reached.values() for x in s)
    want = [(f"CAM{a:03d}", f"CAM{b:03d}", one[a], one[b], n, n / (one[a] + one[b] - n)) for (a, b), n in both.items()]
    assert _rows(audiences.campaign_overlap(pairs)) == sorted(want, key=str)


def test_deciles_keep_ties_together(spark):
    dice = random.Random(2)
    spends = [0] * 400 + [dice.randrange(60) for _ in range(333)]
    df = spark.createDataFrame([(x,) for x in spends], "spend int").repartition(5)
    assert _rows(count_below(df, "spend")) == sorted(((x, sum(y < x for y in spends)) for x in set(spends)), key=str)
    decile = {x: 1 + 10 * sum(y < x for y in spends) // len(spends) for x in set(spends)}
    least = {d: min(x for x in decile if decile[x] == d) for d in decile.values()}
    assert audiences.value_deciles(df, "spend") == sorted(least.items())
    assert audiences.value_deciles(df.where("false"), "spend") == []


def test_matched_lift_equals_brute_force(spark):
    dice = random.Random(3)
    rows = [(dt.date(2024, 1, 1 + dice.randrange(20)), dice.choice(["Toys", "Beauty", None]), dice.random() < 0.3, dice.choice([None, 5.0, 8.0, 13.0]))
            for _ in range(400)]
    groups = defaultdict(lambda: ([], []))
    for day, category, exposed, amount in rows:
        if category and amount:
            groups[day, category][not exposed].append(amount)
    matched = [g for g in groups.values() if min(map(len, g)) >= 2]
    n = sum(len(e) for e, _ in matched)
    mean = lambda x: sum(x) / len(x)
    spread = lambda x: sum((y - mean(x)) ** 2 for y in x) / (len(x) - 1) / len(x)
    exposed, organic = sum(sum(e) for e, _ in matched) / n, sum(len(e) * mean(o) for e, o in matched) / n
    error = math.sqrt(sum((len(e) / n) ** 2 * (spread(e) + spread(o)) for e, o in matched))
    sales = spark.createDataFrame(rows, "day date, category string, ad_exposed boolean, total_amount double")
    assert tuple(lift.matched_exposure_lift(sales).first()) == pytest.approx(
        (n, sum(len(e) for e, _ in groups.values()) - n, exposed, organic, (exposed - organic) / organic * 100, error))
    assert tuple(lift.matched_exposure_lift(sales.where("false")).first()) == (0, 0, None, None, None, None)


def _features(spark, flip_from: int):
    """Features whose labels from quarter ``flip_from`` on are turned around; quarter 1 has one label only."""
    dice, rows = random.Random(4), []
    for i in range(800):
        quarter = 1 + i % 4
        values = {c: dice.randrange(9) for c in schemas.FEATURES} | {"quarter": quarter}
        label = int(values["age"] + dice.random() * 4 > 5) if quarter > 1 else 0
        rows.append((f"T{i:04d}", *(float(values[c]) if c in ("base_price", "discount_pct") else values[c] for c in schemas.FEATURES),
                     1 - label if quarter >= flip_from else label))
    kinds = ["double" if c in ("base_price", "discount_pct") else "int" for c in schemas.FEATURES]
    return spark.createDataFrame(rows, ", ".join(["transaction_id string", *(f"{c} {k}" for c, k in zip(schemas.FEATURES, kinds)), "label int"]))


def test_backtest_never_sees_later_labels(spark):
    scores = []
    for flip_from in (9, 3):
        features = _features(spark, flip_from)
        scored = [modeling.backtest_quarter(features, q, trees=3) for q in (2, 3)]
        scores.append([_rows(s.drop("label")) for s in scored])
        report = {(r.test_quarter, r.model): r for r in modeling.backtest_report(features, scored[0].union(scored[1]), (2, 3, 4)).collect()}
        assert len(report) == 6 and {(r.train_rows, r.test_rows) for (q, _), r in report.items() if q == 3} == {(400, 200)}
        assert report[2, "Logistic Regression"].auc is None and report[4, "Gradient Boosting"].auc is None
        auc = report[3, "Logistic Regression"].auc
        assert auc > 0.8 if flip_from == 9 else auc < 0.2
    assert scores[0] == scores[1]


def test_display_labels_follow_the_reports(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    lines = {(r.section, r.position): r for r in reports.lift_report_display(spark, data_dir).collect()}
    arms = reports.exposure_summary(spark, data_dir).collect()
    welch = reports.ab_test_results(spark, data_dir).first()
    channels = reports.lift_by_channel(spark, data_dir).collect()
    assert len(lines) == len(arms) + len(channels)
    first = lines["exposure", 1]
    assert tuple(first)[2:] == ("Yes (ad)", f"{arms[0].txn_count:,}", f"{arms[0].avg_order_value}", f"{welch.lift_pct:+.2f}%")
    assert lines["exposure", 2].label == "No (organic)" and lines["exposure", 2].lift_label is None
    for place, channel in enumerate(channels, 1):
        line = lines["channel", place]
        assert (line.label, line.lift_label) == (channel.channel, f"{channel.lift_vs_organic_pct:+.2f}%")
