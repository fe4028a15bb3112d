"""Judge documents by their text and by the sites they come from.

A document's text gives evidence: the log-odds of a logistic model over the
signs of quality. Its host and its path within the host add what is known about
their other documents. Both levels are estimated by empirical Bayes: a host's
share of good documents is a Beta posterior around the global share, and a
path's is one around its host's. How strongly a level holds on to its prior
follows from how much its groups really differ, beyond what chance explains;
a group with few labels stays near the prior, and one without any is at it.

The log-odds add up: text evidence, plus what the path's posterior says beyond
the global share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.llm import logistic
from adlift.llm.measures import MEASURES, SIGNS, ratio, with_measures
from adlift.session import shared_dir

#: At most so many labelled documents fit the text model, those with the smallest key hashes.
LABELLED_TEXTS = 20_000
#: Bounds for the weight of a prior, in labelled documents.
LEAST_PRIOR, MOST_PRIOR = 2.0, 10_000.0


def _features() -> list[Column]:
    """Signs on a log scale, whether they occur at all, and the text's length."""
    signs = [ratio(*parts) for parts in SIGNS.values()]
    return [*(F.log1p(10 * x) for x in signs), *((x > 0).cast("double") for x in signs), F.log1p("n_words")]


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def prior_weight(groups: DataFrame) -> float:
    """Labelled documents that the prior of one level is worth.

    ``groups`` has ``good`` and ``n`` labels of each group and the share
    ``prior`` expected of it. The squared differences from the prior, less what
    chance alone would give, estimate the true variance between groups.
    """
    p, n = F.col("prior"), F.col("n")
    spread, noise, scale, mean = groups.where("n > 0").agg(
        F.sum(n * F.pow(F.col("good") / n - p, 2)), F.sum(p * (1 - p)), F.sum(n), F.sum(n * p * (1 - p))).first()
    if not scale or spread <= noise:
        return MOST_PRIOR
    return float(np.clip((mean / scale) / ((spread - noise) / scale) - 1, LEAST_PRIOR, MOST_PRIOR))


def _posterior(groups: DataFrame) -> DataFrame:
    weight = prior_weight(groups)
    return groups.withColumn("share", (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight))


def site_shares(labelled: DataFrame, overall: float) -> tuple[DataFrame, DataFrame]:
    """Posterior ``share`` of good documents per host, and per host and path.

    ``labelled`` has ``host``, ``path`` and ``good``; it is reduced to one row
    per path first, so a host with most of the documents is no burden.
    """
    counts = labelled.groupBy("host", "path").agg(F.count_if("good").alias("good"), F.count(F.lit(1)).alias("n")).checkpoint()
    hosts = _posterior(counts.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
                       .withColumn("prior", F.lit(overall))).select("host", "share").checkpoint()
    paths = _posterior(counts.join(hosts.withColumnRenamed("share", "prior"), "host")).select("host", "path", "share")
    return hosts, paths


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every text by its ``features``; other columns stay."""
    measured = with_measures(docs, text)
    rest = [c for c in docs.columns if c not in (text, "features", *MEASURES)]
    return measured.select(*rest, F.array(*_features()).alias("features"))


def score_quality(texts: DataFrame, labels: DataFrame, training: str, key: str = "doc_id", host: str = "host",
                  path: str = "path", label: str = "quality", labelled_texts: int = LABELLED_TEXTS) -> DataFrame:
    """Chance that each document is good.

    ``texts`` has ``key``, ``features`` (see ``text_features``), ``host`` and
    ``path``. Learns from ``labels`` (``key`` and ``label``, 1 for good and 0
    for bad) where the SQL condition ``training`` on the key holds. Returns
    ``key``, ``host``, ``path``, ``training``, ``text_odds`` (log-odds from the
    text), ``site_share`` (posterior of host and path) and ``score``. Null hosts
    and paths are groups of their own. Null and blank texts are judged as texts
    of length zero. Repeated rows get equal scores. Without labels the score is
    0.5.
    """
    shared_dir(texts.sparkSession)
    slim = texts.select(F.col(key).alias(key), F.coalesce(F.col(host), F.lit("")).alias("host"),
                        F.coalesce(F.col(path), F.lit("")).alias("path"), "features").checkpoint()
    known = labels.where(F.col(label).isin(0, 1) & F.expr(training)).select(
        F.col(key).alias("_key"), (F.col(label) == 1).alias("good"))
    labelled = slim.join(known, F.col(key) == F.col("_key")).select("_key", "host", "path", "features", "good").checkpoint()
    sample = (labelled.orderBy(F.xxhash64("_key"), "_key").limit(labelled_texts).select("features", "good").toArrow())
    features = np.array(sample["features"].to_pylist(), float).reshape(len(sample), 2 * len(SIGNS) + 1)
    centre, scale = (features.mean(axis=0), features.std(axis=0) + 1e-9) if len(sample) else (0.0, np.ones(features.shape[1]))
    weights = logistic.fit((features - centre) / scale, sample["good"].to_numpy(zero_copy_only=False).astype(float), penalty=1.0)
    slope = weights[1:] / scale
    intercept = float(weights[0] - np.sum(slope * centre))
    odds = sum((F.col("features")[i] * float(w) for i, w in enumerate(slope)), F.lit(intercept))

    good, n = labelled.agg(F.count_if("good"), F.count(F.lit(1))).first()
    overall = (good + 0.5) / (n + 1)
    hosts, paths = site_shares(labelled, overall)
    placed = slim.join(paths.withColumnRenamed("share", "path_share"), ["host", "path"], "left").join(
        hosts.withColumnRenamed("share", "host_share"), "host", "left")
    share = F.coalesce("path_share", "host_share", F.lit(overall))
    total = odds + _log_odds(share) - _log_odds(F.lit(overall))
    return placed.select(key, "host", "path", F.coalesce(F.expr(training), F.lit(False)).alias("training"),
                         odds.alias("text_odds"), share.alias("site_share"), (1 / (1 + F.exp(-total))).alias("score"))


def with_sites(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to documents.

    A page's address ends in the number of the document made from it; its host,
    without ``www``, ``m`` or ``blog``, and its first path segment are used. A
    document without a page has its source as host and its language as path.
    """
    part = r"^https?://(?:(?:www|m|blog)\.)?([^/]+)/([^/]+)/(\d+)"
    sites = (pages.select(*(F.regexp_extract("url", part, i).alias(name) for i, name in enumerate(("_host", "_path", "_number"), 1)))
             .where("_number <> ''").groupBy(F.col("_number").cast("long").alias("_doc"))
             .agg(F.min(F.struct("_host", "_path")).alias("_site")))
    joined = docs.drop("host", "path").join(sites, F.col("doc_id") == F.col("_doc"), "left")
    return joined.withColumns({"host": F.coalesce("_site._host", "source"), "path": F.coalesce("_site._path", "lang")}).drop("_doc", "_site")


def held_out_quality(docs: DataFrame, pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of all documents, learnt from four fifths of the labels: those
    whose CRC-32 of the id, modulo 5, is not 0."""
    texts = text_features(docs.select("doc_id", "text", "source", "lang"))
    scored = score_quality(with_sites(texts, pages), labels, "crc32(cast(doc_id as string)) % 5 <> 0")
    return scored.select("doc_id", "host", "path", (~F.col("training")).alias("held_out"), "text_odds", "site_share",
                         "score", (F.col("score") >= 0.5).alias("kept"))
