"""Streaming loads reach the batch results, whatever the batching, and survive restarts."""

import dataclasses
import datetime as dt
import shutil

import pytest

from adlift import schemas
from adlift.operators import attribution, experiments
from adlift.plans.star import StarSchema
from adlift.sources.raw import RawTables
from adlift.streaming import purchases as stream
from adlift.streaming.totals import PurchaseTotals

from fixtures import campaign, product, purchase, shopper, write_raw

UTC = dt.timezone.utc


def _feed():
    """Deliveries with repeats, a correction that drops the campaign, an older
    version arriving after a newer one, a late row and one dated outside 2024."""
    def t(day, hour=6):
        return dt.datetime(2024, 3, day, hour, tzinfo=UTC)

    return [
        [purchase("T00000000000001", "C000000001", 100, "CAM001", ingested=t(2)),
         purchase("T00000000000002", "C000000002", 50, None, ingested=t(2)),
         purchase("T00000000000003", "C000000001", 30, "CAM002", ingested=t(2))],
        [purchase("T00000000000001", "C000000001", 100, "CAM001", ingested=t(2)),
         purchase("T00000000000003", "C000000001", 35, None, ingested=t(9)),
         purchase("T00000000000004", "C000000002", 70, "CAM001", day=dt.datetime(2023, 12, 30, 9), ingested=t(3))],
        [purchase("T00000000000003", "C000000001", 33, "CAM002", ingested=t(4)),
         purchase("T00000000000005", "C000000003", 20, "CAM002", day=dt.datetime(2024, 1, 2, 9), ingested=t(28))],
    ]


@pytest.fixture()
def setup(spark, tmp_path):
    batches = _feed()
    everything = [row for batch in batches for row in batch]
    raw_dir = write_raw(spark, tmp_path / "raw", [shopper(f"C00000000{i}") for i in (1, 2, 3)],
                        [product("P000000001")],
                        [campaign("CAM001", "A", "search", "Toys", 100), campaign("CAM002", "B", "social", "Toys", 200)],
                        everything)
    star = StarSchema(spark, RawTables.read(spark, raw_dir))
    feed_dir = tmp_path / "feed"
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schemas.PURCHASES.schema).coalesce(1).write.parquet(str(feed_dir / f"part{i}"))
    return star, feed_dir, tmp_path


def _files(feed_dir):
    return sorted(str(p) for p in feed_dir.glob("part*/*.parquet"))


def _stage(files, target):
    target.mkdir(parents=True, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, target / f"f{i}.parquet")


def _log(spark, star, root):
    return stream.PurchaseVersionLog(spark, str(root), star.dim_customer, star.dim_product, star.dim_campaign)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _without_key(df):
    return sorted(tuple(r) for r in df.drop("transaction_sk").collect())


def test_stream_load_equals_batch_fact(spark, setup):
    star, feed_dir, tmp = setup
    _stage(_files(feed_dir), tmp / "in")
    source = stream.purchase_stream(spark, str(tmp / "in"), max_files_per_trigger=1)
    log = _log(spark, star, tmp / "log")
    fact = stream.purchase_stream_load(source, log, str(tmp / "ck"))
    assert _without_key(fact) == _without_key(star.fact)
    keys = [r.transaction_sk for r in fact.collect()]
    assert len(set(keys)) == len(keys) and None not in keys
    assert [r.transaction_id for r in log.quarantine().collect()] == ["T00000000000004"]


def test_restart_resumes_without_loss_or_double_counting(spark, setup):
    star, feed_dir, tmp = setup
    files = _files(feed_dir)
    _stage(files[:1], tmp / "in")
    log = _log(spark, star, tmp / "log")
    stream.purchase_stream_load(stream.purchase_stream(spark, str(tmp / "in"), max_files_per_trigger=1),
                                log, str(tmp / "ck"))
    first_keys = {r.transaction_id: r.transaction_sk for r in log.fact().collect()}
    for i, f in enumerate(files[1:], start=1):
        shutil.copy(f, tmp / "in" / f"f{i}.parquet")
    fact = stream.purchase_stream_load(stream.purchase_stream(spark, str(tmp / "in"), max_files_per_trigger=1),
                                       log, str(tmp / "ck"))
    assert _without_key(fact) == _without_key(star.fact)
    later = {r.transaction_id: r.transaction_sk for r in fact.collect()}
    assert all(later[k] == v for k, v in first_keys.items() if k in later)


def test_replayed_batch_changes_nothing(spark, setup):
    star, feed_dir, tmp = setup
    log = _log(spark, star, tmp / "log")
    batch = spark.read.parquet(_files(feed_dir)[1])
    log.apply_batch(spark.read.parquet(_files(feed_dir)[0]), 0)
    log.apply_batch(batch, 1)
    once = _without_key(log.fact())
    log.apply_batch(batch, 1)
    assert _without_key(log.fact()) == once


def test_live_summaries_match_batch_after_every_file_and_restart(spark, setup):
    star, feed_dir, tmp = setup
    (tmp / "in").mkdir()
    totals = PurchaseTotals(spark, str(tmp / "totals"))
    for i, file in enumerate(_files(feed_dir)):
        shutil.copy(file, tmp / "in" / f"f{i}.parquet")
        source = stream.purchase_stream(spark, str(tmp / "in"), max_files_per_trigger=1)
        summary = stream.streaming_exposure_summary(source, totals, str(tmp / "ck"))
        so_far = StarSchema(spark, dataclasses.replace(star.raw, purchases=spark.read.parquet(str(tmp / "in"))))
        assert _rows(summary) == _rows(experiments.exposure_summary(so_far.facts))
    revenue = stream.streaming_last_touch_revenue(source, totals, star.dim_campaign, str(tmp / "ck"))
    assert _rows(revenue) == _rows(attribution.last_touch_attribution(star.facts, star.dim_campaign).select(revenue.columns))


def test_repeated_batch_of_changes_counts_once(spark, tmp_path):
    totals = PurchaseTotals(spark, str(tmp_path / "totals"))
    change = spark.createDataFrame([(True, "CAM001", 1, 1, 250)], "ad_exposed boolean, campaign_id string, purchases long, priced long, cents long")
    for batch in (0, 1, 1):
        totals.apply_batch(change, batch)
    assert [(r.purchases, float(r.revenue)) for r in totals.current().collect()] == [(2, 5.0)]


def test_lateness_counts(spark, setup):
    star, feed_dir, tmp = setup
    _stage(_files(feed_dir), tmp / "in")
    source = stream.purchase_stream(spark, str(tmp / "in"), max_files_per_trigger=1)
    out = stream.daily_purchases_with_lateness(source, stream.LatenessLog(spark, str(tmp / "pairs")), str(tmp / "ck"))
    got = {r.purchase_day: (r.on_time, r.late_only) for r in out.collect()}
    assert got == {dt.date(2024, 3, 1): (3, 0), dt.date(2023, 12, 30): (0, 1), dt.date(2024, 1, 2): (0, 1)}


def test_compacted_log_keeps_the_fact_and_accepts_later_batches(spark, setup):
    star, feed_dir, tmp = setup
    files = _files(feed_dir)
    log = _log(spark, star, tmp / "log")
    log.apply_batch(spark.read.parquet(files[0]), 0)
    log.apply_batch(spark.read.parquet(files[1]), 1)
    before = sorted(tuple(r) for r in log.fact().collect())
    small = log.compacted(str(tmp / "compact"))
    assert sorted(tuple(r) for r in small.fact().collect()) == before
    assert spark.read.parquet(small.versions_path).count() == spark.read.parquet(small.versions_path) \
        .select("transaction_id").distinct().count()
    small.apply_batch(spark.read.parquet(files[2]), 2)
    assert _without_key(small.fact()) == _without_key(star.fact)


def test_live_summary_takes_few_calls_for_a_large_first_load(spark, tmp_path, monkeypatch):
    """Purchases share groups of state; made-up rows, each delivered twice with another amount."""
    from adlift.streaming import totals as live

    monkeypatch.setattr(live, "GROUPS", 4)
    t = [dt.datetime(2024, 3, d, tzinfo=UTC) for d in (2, 3)]
    for i, amount in enumerate((10, 7)):
        rows = [purchase(f"T{n:014d}", "C000000001", amount, "CAM001" if n % 2 else None, ingested=t[i]) for n in range(200)]
        spark.createDataFrame(rows, schemas.PURCHASES.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        totals = PurchaseTotals(spark, str(tmp_path / "totals"))
        changes = live.purchase_changes(stream.purchase_stream(spark, str(tmp_path / "in")))
        calls = []
        stream.run_available(changes, lambda batch, n: (calls.append(batch.count()), totals.apply_batch(batch, n)), str(tmp_path / "ck"))
        assert sum(calls) <= 4 * 2
        assert sorted((r.ad_exposed, r.purchases, float(r.revenue)) for r in totals.current().collect()) == [
            (False, 100, 100.0 * amount), (True, 100, 100.0 * amount)]


def test_totals_are_added_up_in_many_tasks(spark, tmp_path):
    """One task must not hold the sums of all partitions; the changes are made up."""
    context, adaptive = spark.sparkContext, spark.conf.get("spark.sql.adaptive.enabled")
    change = spark.range(0, 100, 1, 3).selectExpr("true AS ad_exposed", "concat('CAM', id) AS campaign_id", "1L AS purchases", "1L AS priced", "id AS cents")
    totals = PurchaseTotals(spark, str(tmp_path / "totals"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    context.setJobGroup("totals", "one batch")
    try:
        totals.apply_batch(change, 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("totals") for s in tracker.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [stage.numTasks for stage in stages]
    assert totals.current().count() == 100
