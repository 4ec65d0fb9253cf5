"""URL filter: hand-written host and path rules, then a learned verdict.

URLs without a rule are judged by a logistic regression on hashed character
n-grams of host and path, fitted on a small labelled URL table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.words import bound

NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """Decides every URL of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str  # "allow" or "block"
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(text: Column, prefix: str) -> Column:
    """Character n-grams of a text with its ends marked; ``prefix`` keeps the
    n-grams of hosts and paths apart.  One regular-expression scan for each
    size finds them, so the work grows with the length of the text alone."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        found = F.regexp_extract_all(marked, F.lit(rf"(?s)(?=(.{{{n}}}))."), F.lit(1))
        return F.when(F.length(marked) < n, F.array(marked)).otherwise(found)

    return F.transform(F.concat(*[of_size(n) for n in NGRAM_SIZES]), lambda gram: F.concat(F.lit(prefix), gram))


def _with_grams(urls: DataFrame, url_col: str) -> DataFrame:
    parts = F.struct(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    grams = bound(parts, lambda url: F.concat(_ngrams(url["host"], "h:"), _ngrams(url["path"], "p:")))
    return urls.withColumn("_grams", grams)


def fit_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """Fit on a small labelled table; ``label_col`` is 1 for URLs to block."""
    rows = _with_grams(
        labelled.select(F.col(url_col).alias("_url"), F.col(label_col).cast("double").alias("_label")).dropna(), "_url"
    )
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=HASH_BUCKETS, binary=True)
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.02, standardization=False)
    return Pipeline(stages=[hashing, regression]).fit(rows)


def _rule_choice(host: Column, path: Column, rules: Sequence[UrlRule], value) -> Column:
    """The value of the longest fitting rule: the first in descending length."""
    choices = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.lit(value(rule))
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    ]
    return F.coalesce(*choices, F.lit(None).cast("string"))


def judge_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: Sequence[UrlRule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability), a row for each page.

    ``rules`` is the short list a team keeps by hand; it becomes part of the
    row expression, so nothing is joined or shuffled.  A null URL or one
    without ``://`` has an empty host and path and is judged by the model
    like any other.  Repeated rows are judged alike; other columns of
    ``pages`` are ignored, and an empty table gives an empty result.
    """
    rows = _with_grams(pages.select(F.col(id_col), F.col(url_col).alias("_url")), "_url")
    scored = model.transform(rows).withColumns(
        {
            "block_probability": F.get(vector_to_array("probability"), F.lit(1)),
            "host": url_host(F.col("_url")),
            "path": url_path(F.col("_url")),
        }
    )
    host, path = F.col("host"), F.col("path")
    learned = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return scored.select(
        id_col,
        "host",
        "path",
        _rule_choice(host, path, rules, lambda rule: rule.text).alias("rule"),
        F.coalesce(_rule_choice(host, path, rules, lambda rule: rule.verdict), learned).alias("verdict"),
        "block_probability",
    )
