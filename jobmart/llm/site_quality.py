"""Quality classifier with site priors: hierarchical empirical Bayes.

A logistic regression on a few statistics of the text gives the evidence of
the document itself.  Its site adds a prior: the mean quality of the host's
documents, shrunk towards the corpus mean, and within it the mean of the
host's section, shrunk towards the host.  Sparse sites stay near the level
above them.  Both means leave the document itself out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.llm.words import bound, count_of, worded_lines, words

FEATURES = ("log_words", "word_length", "symbols", "distinct_words", "distinct_lines")
TRAINING_ROWS = 20_000


def _text_features(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    tokens = bound(
        words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"))
    )
    lines = bound(worded_lines(text), lambda x: F.size(F.array_distinct(x)) / F.greatest(F.size(x), F.lit(1)))

    def of(t: Column) -> Column:
        n = F.greatest(t["n"], F.lit(1))
        return F.struct(
            F.log1p(t["n"]).alias("log_words"),
            F.least(F.length(text) / n, F.lit(50.0)).alias("word_length"),
            F.least(count_of(text, r"[#*$%&|<>]") / n, F.lit(3.0)).alias("symbols"),
            # long texts repeat more words: compare with the square root law
            F.least(t["distinct"] / F.sqrt(n), F.sqrt(n)).alias("distinct_words"),
            lines.alias("distinct_lines"),
        )

    return bound(tokens, of)


def fit_quality_model(
    features: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", rows: int = TRAINING_ROWS
) -> LogisticRegressionModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of the id."""
    labelled = (
        features.join(labels.select(id_col, F.col(label_col).cast("double").alias("_label")).dropna(), id_col)
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(rows)
    )
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(labelled)
    return LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-3).fit(assembled)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    levels: Sequence[str] = ("source", "lang"),
    prior_documents: float = 50.0,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, levels, evidence, prior, quality, kept) of every document.

    ``levels`` name the site columns from the host down.  A level's mean
    counts as ``prior_documents`` documents for the level below.  ``quality``
    is the evidence with the corpus mean replaced by the site's prior;
    documents below ``threshold`` are not kept.  Null or empty texts have the
    features of an empty text; a null host or section is a site of its own.
    With no labels or labels of one class there is nothing to learn from, and
    Spark's regression decides by their majority; no labels at all is an error.
    An empty table has an empty result.
    """
    sites = [f"_level{i}" for i in range(len(levels))]
    rows = documents.select(
        F.col(id_col),
        *[F.to_json(F.array(F.col(c).cast("string"))).alias(s) for c, s in zip(levels, sites)],
        _text_features(F.col(text_col)).alias("_f"),
    ).select(id_col, *sites, "_f.*")
    features = stored(rows, "quality-features")
    named = [F.get(F.from_json(s, "array<string>"), F.lit(0)).alias(c) for s, c in zip(sites, levels)]
    if features.isEmpty():
        numbers = [F.lit(0.0).alias(name) for name in ("evidence", "prior", "quality")]
        return features.select(id_col, *named, *numbers, F.lit(True).alias("kept"))
    model = fit_quality_model(features, labels, id_col)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(features)
    model.setFeaturesCol("_features").setProbabilityCol("_p")
    scored = model.transform(assembled).select(id_col, *sites, F.get(vector_to_array("_p"), F.lit(1)).alias("evidence"))
    scored = stored(scored, "quality-evidence")

    corpus_mean = scored.agg(F.avg("evidence")).first()[0] or 0.5
    result = scored.withColumn("prior", F.lit(float(corpus_mean)))
    for depth in range(1, len(sites) + 1):
        site = sites[:depth]
        # Stored, the sums have a shuffle of their own or none, so that Spark can split a site with many documents.
        sums = stored(
            scored.groupBy(*site).agg(F.count(F.lit(1)).alias("_n"), F.sum("evidence").alias("_sum")), "site-sums"
        )
        others = (F.col("_sum") - F.col("evidence") + prior_documents * F.col("prior")) / (
            F.col("_n") - 1 + prior_documents
        )
        result = result.join(sums, site).withColumn("prior", others).drop("_n", "_sum")
    shifted = _logit(F.col("evidence")) + _logit(F.col("prior")) - _logit(F.lit(float(corpus_mean)))
    quality = 1 / (1 + F.exp(-shifted))
    return result.select(id_col, *named, "evidence", "prior", quality.alias("quality"), (quality >= threshold).alias("kept"))
