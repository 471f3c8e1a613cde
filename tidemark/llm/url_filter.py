"""Blocked and allowed URLs: domain rules first, then logistic regression on character n-grams.

The rules decide part of all URLs.  Those decided URLs are a labelled table, and
a model of their hosts and paths judges the URLs that no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.tables import read_table

#: ``(host and start of the path, verdict)``; a rule covers its host and all subdomains, and the longest one wins.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

GRAM = 3
FEATURES = 1 << 14
TRAINING_ROWS = 20_000  # most labelled URLs that a model is fitted on

_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) from the first ``://`` on, and path; both empty for a null or another text."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _ASCII_UPPER, _ASCII_LOWER), F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that covers ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def _grams(text: Column, mark: str) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(framed) - GRAM + 1, F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(GRAM))))


def url_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) and ``features``: hashed n-grams of both, marked apart."""
    grams = urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def train_url_filter(labelled: DataFrame, most: int = TRAINING_ROWS) -> LogisticRegressionModel | None:
    """Fit on ``(host, path, verdict)``, at most ``most`` different rows drawn by a hash; None without any row."""
    drawn = labelled.select("host", "path", "verdict").distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(most)
    rows = url_features(stored(drawn, "labelled_urls")).select("features", (F.col("verdict") == "block").cast("double").alias("label"))
    if rows.isEmpty():
        return None
    return LogisticRegression(maxIter=30, regParam=0.001).fit(rows)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``block`` or ``allow``).

    A URL that no rule covers gets the model's verdict; if no URL is covered
    there is nothing to learn from, and it is allowed.
    """
    verdict = F.lit(None).cast("string")
    for rule, says in rules:
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    host, path = host_and_path(F.col(url_column))
    judged = (
        pages.drop("host", "path", "rule", "verdict")
        .withColumns({"host": host, "path": path})
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    )
    ruled = judged.withColumn("verdict", verdict)
    model = train_url_filter(ruled.where("verdict is not null").select("host", "path", "verdict"))
    if model is None:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    model.setPredictionCol("blocked").setProbabilityCol("").setRawPredictionCol("")
    guess = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return model.transform(url_features(ruled)).withColumn("verdict", F.coalesce("verdict", guess)).drop("features", "blocked")


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the URL of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
