"""URL filtering: rules for hosts and paths, and a trained verdict elsewhere.

The verdict comes from gradient-boosted trees on lexical features: length,
depth, digit share, character entropy, parameter count, hyphens in the host
and how often labelled URLs with the same host suffix were bad. DataFrame
functions and Spark ML only.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.session import checkpoint_root

TRAINING_URLS = 20_000
THRESHOLD = 0.5
FEATURES = ["n_chars", "host_chars", "depth", "subdomains", "digit_share", "entropy", "parameters", "hyphens", "suffix_bad_share"]


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From behind the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with all features but the suffix share."""
    url, n = F.col("url"), F.greatest(F.length("url"), F.lit(1))
    share = lambda c: (F.length("url") - F.length(F.replace(url, c, F.lit("")))) / n
    bits = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return urls.withColumns(
        {
            "n_chars": F.length("url").cast("double"),
            "host_chars": F.length("host").cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
            "subdomains": F.size(F.split("host", r"\.")).cast("double"),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / n,
            "entropy": F.coalesce(bits, F.lit(0.0)),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
            "hyphens": F.regexp_count(F.col("host"), F.lit("-")).cast("double"),
            "suffix": _suffix(F.col("host")),
        }
    )


def _parts(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})


class Model:
    """Trees, and the share of bad URLs per host suffix they were fitted with."""

    def __init__(self, trees: GBTClassificationModel, suffixes: DataFrame, overall: float):
        self.trees, self.suffixes, self.overall = trees, suffixes, overall

    def probability(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path, ...) with ``bad``, the probability of a bad URL."""
        rows = _features(urls).join(self.suffixes, "suffix", "left").fillna({"suffix_bad_share": self.overall})
        scored = self.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("bad"))


def train(labelled: DataFrame, rows: int = TRAINING_URLS) -> Model | None:
    """Fit on up to ``rows`` distinct labelled URLs (url, bad 0 or 1), picked by
    a hash; the suffix shares count all of them. None when one of the labels is
    missing."""
    checkpoint_root(labelled.sparkSession)
    known = labelled.where("url is not null and bad in (0, 1)").groupBy("url").agg(F.max("bad").cast("double").alias("label"))
    counts = known.groupBy(_suffix(host_of(F.col("url"))).alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("bad")).checkpoint()
    n, bad = counts.agg(F.sum("n"), F.sum("bad")).first()
    if not n or not 0 < bad < n:
        return None
    # Smoothed by ten average URLs, so a rare suffix says little.
    suffixes = counts.select("suffix", ((F.col("bad") + 10 * bad / n) / (F.col("n") + 10)).alias("suffix_bad_share"))
    sample = _features(_parts(known.orderBy(F.xxhash64("url"), "url").limit(rows)))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample.join(suffixes, "suffix"))
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(rows.select("features", "label").coalesce(2))
    return Model(trees, suffixes, bad / n)


def judge(pages: DataFrame, rules: DataFrame, model: Model | None, id_col: str = "page_id", url_col: str = "url", threshold: float = THRESHOLD) -> DataFrame:
    """(id, host, path, rule, verdict) per row of ``pages``.

    ``rules`` holds host, path and verdict ("allow" or "block"). A rule fits its
    host and all subdomains where the URL's path starts with the rule's; the
    longest one wins (on equal length "block"). URLs without a rule get the
    model's verdict, or "allow" without a model. Each distinct URL is judged
    once. NULL URLs and such without ``://`` have an empty host and path; repeated
    rows stay repeated, empty tables give an empty result, other columns are
    ignored.
    """
    source = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    urls = _parts(source.select("url").distinct())
    labels = F.split("host", r"\.")
    names = F.transform(labels, lambda x, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    own = rules.select(F.col("host").alias("on"), F.col("path").alias("under"), F.col("verdict").alias("says"))
    fits = urls.withColumn("on", F.explode(names)).join(own, "on").where(F.col("path").startswith(F.col("under")))
    rule = F.concat("on", "under")
    best = fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("n"), "says", rule.alias("rule"))).alias("best"))
    scored = model.probability(urls) if model else urls.withColumn("bad", F.lit(0.0))
    verdict = F.coalesce("best.says", F.when(F.col("bad") >= threshold, "block").otherwise("allow"))
    decided = scored.join(best, "url", "left").select("url", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))
    return source.join(decided, "url").select(F.col("id").alias(id_col), "host", "path", "rule", "verdict")
