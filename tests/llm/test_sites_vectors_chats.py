"""Site quality, near vectors and transcripts, on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from adlift.llm import near_vectors, site_quality, transcripts


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    near = np.concatenate([base[:20] + rng.normal(scale=0.05, size=(20, 16)), base[:10] * 3, base[:5]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([base, near]))]
    odd = [(200, None), (201, []), (202, [0.0] * 16), (203, [1.0, None] * 8), (204, [float("nan")] * 16), (205, [1.0, 2.0])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group[None], len(rows)).min(axis=1))
    want = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(rows))}
    want |= {i: (0, i, True) for i, _ in odd}
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    assert {r[0]: tuple(r[1:]) for r in near_vectors.near_vector_groups(df).collect()} == want
    assert near_vectors.near_vector_groups(df.where("false")).count() == 0


def test_large_group_of_near_copies_has_all_its_links(spark):
    """Random vectors made up for the test: one group that alone would fill ten lists."""
    rng = np.random.default_rng(6)
    rows = np.concatenate([rng.normal(size=(500, 16)), np.ones(16) + rng.normal(scale=0.1, size=(2000, 16))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    out = {r.vec_id: r for r in near_vectors.near_vector_groups(df, probes=1).where("vec_id >= 500").collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit[500:] @ unit.T >= 0.95).sum(axis=1) - 1
    assert [out[500 + i].n_links for i in range(2000)] == want.tolist()


def test_links_found_from_one_end_count_at_both(spark, monkeypatch):
    """Pairs made up for the test, far from all centres, that search few lists."""
    monkeypatch.setattr(near_vectors, "LIST_SIZE", 20)
    rng = np.random.default_rng(8)
    one = rng.normal(size=(1500, 16))
    rows = np.concatenate([one, one + rng.normal(scale=0.2, size=one.shape)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    out = {r.vec_id: r.n_links for r in near_vectors.near_vector_groups(df, probes=3).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    lone = [i for i in range(1500) if linked[i].sum() == linked[i + 1500].sum() == 1 and linked[i, i + 1500]]
    assert len(lone) > 500 and all(out[i] == out[i + 1500] for i in lone)


def test_sites_with_few_labels_stay_near_the_whole(spark):
    rows = [("good.example", "a", i % 20 != 0) for i in range(400)] + [("bad.example", "a", i % 20 == 0) for i in range(400)]
    rows.append(("new.example", "a", False))
    hosts, _ = site_quality.site_shares(spark.createDataFrame(rows, "host string, path string, good boolean"), 0.5)
    share = {r.host: r.share for r in hosts.collect()}
    assert share["good.example"] > 0.9 and share["bad.example"] < 0.1 and 0.1 < share["new.example"] < 0.5


def test_marker_inside_a_turn_stays(spark):
    """A chat turn made up for the test, whose second line only looks like a new speaker."""
    class OneTurn:
        def states(self, seen):
            return [4] + [5] * (len(seen) - 1)

    df = spark.createDataFrame([(1, "AI: The result:\nAnswer: 42")], "conv_id long, text string")
    assert transcripts.format_transcripts(df, OneTurn()).first().texts == ["The result:\nAnswer: 42"]


def test_marked_transcripts_round_trip(spark):
    """Chat turns made up for the test, all with speaker markers."""
    turns = [(c, t, ("user", "assistant")[t % 2], ("User: ", "AI: ")[t % 2] + f"line {c}\nmore {t}") for c in range(30) for t in range(4)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    model = transcripts.learn_roles(df)
    texts = [(1, "\n".join(x[3] for x in turns[:4])), (2, None), (3, "")]
    out = {r.conv_id: r for r in transcripts.format_transcripts(spark.createDataFrame(texts, "conv_id long, text string"), model).collect()}
    assert out[1].roles == ["user", "assistant"] * 2 and out[1].texts[1] == "line 0\nmore 1"
    assert out[2].roles == [] and out[3].chat == ""
    assert transcripts.learn_roles(df.withColumn("role", F.lit(None).cast("string"))).first.shape == (6,)
