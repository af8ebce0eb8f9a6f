"""Allow or block web pages by their url: host rules first, then a learned verdict.

The learned part is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled urls.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pingscope.llm.store import small_table

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16
#: Share of pages that are expected to be blocked.
BLOCKED_SHARE = 0.25

def host_of(url: str | Column) -> Column:
    """Lower-cased host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: str, path: str, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Field ``value`` (0: rule, 1: verdict) of the longest rule that fits, else null.

    A rule ``host/path`` fits its host and all subdomains, where the url's path
    starts with the rule's.
    """
    tests = []
    for rule in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule[0].partition("/")
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit("." + domain))) & F.startswith(F.col(path), F.lit(slash + rest))
        tests.append(F.when(fits, F.lit(rule[value])))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def url_grams(host: str, path: str) -> Column:
    """Character n-grams of host and path, each marked at its start and end."""
    def grams(text: Column, n: int) -> Column:
        last = F.length(text) - n + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))
    return F.concat(*(grams(F.concat(F.lit(open_), F.coalesce(F.col(c), F.lit("")), F.lit(">")), n)
                      for c, open_ in ((host, "<"), (path, "|")) for n in GRAM_SIZES))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small training table (url, blocked): invented urls under reserved domains, labelled by hand in ``labelled_urls.txt``."""
    lines = resources.files("pingscope.llm").joinpath("labelled_urls.txt").read_text("utf-8").splitlines()
    return small_table(spark, [{"url": url, "blocked": int(label == "block")} for label, url in map(str.split, lines)], "url:string,blocked:int")


def _with_grams(urls: DataFrame, url_col: str) -> DataFrame:
    urls = urls.withColumns({"host": host_of(url_col), "path": path_of(url_col)})
    return urls.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))}).withColumn("grams", url_grams("host", "path"))


def train(labelled: DataFrame, blocked_share: float = BLOCKED_SHARE) -> PipelineModel:
    """Fit the verdict on a table (url, blocked 0/1) of at most some thousand rows.

    Rows are weighed as if ``blocked_share`` of them were blocked, as among the
    pages to be judged, so that a url without telling parts is allowed.
    """
    rows = labelled.select("url", F.col("blocked").cast("double").alias("label")).na.drop()
    share = min(0.99, max(0.01, rows.select(F.avg("label")).first()[0] or 0))
    weight = F.when(F.col("label") > 0, blocked_share / share).otherwise((1 - blocked_share) / (1 - share))
    rows = _with_grams(rows.withColumn("weight", weight), "url")
    return Pipeline(stages=[HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
                            LogisticRegression(regParam=0.01, maxIter=50, weightCol="weight")]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = (), id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` are pairs of a rule such as ``example.org/shop/`` and its verdict,
    ``allow`` or ``block``; the longest that fits decides.  Elsewhere pages with
    a score (probability that the url is to be blocked) of 0.5 or more are
    blocked.  A url that is null, empty or has no ``://`` has an empty host and
    path and gets the model's verdict on those.
    """
    rows = _with_grams(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url")
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select("id", "host", "path", rule_for("host", "path", rules, 0).alias("rule"), "score", F.coalesce(
        rule_for("host", "path", rules, 1), F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"))
