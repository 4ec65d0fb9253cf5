"""Learned predictions: job level, work type, skills from summary text, and
occupation clusters of titles.

Postings are split deterministically: a labelled posting is held out when
the last digit of its link's final run of digits is 0 or 5 (the run is
divisible by 5); the others train.  Models are Spark ML pipelines (hashed
bag-of-words features and multinomial logistic regression), so training
is a distributed tree aggregation and scoring a narrow map.

A posting's tokens are made where its rows have met, so titles, skill lists and
summaries are shuffled, never single tokens.  The features are stored once for
all passes of the training and for scoring.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import WHITESPACE_CLASS, normalize_text, strip_ws
from jobmart.operators.joins import materialize
from jobmart.operators.ranking import top_k_per_group
from jobmart.plans.common import posting_skills
from jobmart.plans.deliveries import latest_postings
from jobmart.plans.summaries import skills_from_summaries

LEVELS = ("Mid senior", "Associate")
WORK_TYPES = ("Onsite", "Hybrid", "Remote")
_NON_ALNUM = "[^\\p{L}\\p{N}]+"
FEATURES = 1 << 18


def is_held_out(link: str | Column = "job_link") -> Column:
    """True when the link's final run of digits is divisible by 5."""
    col = F.col(link) if isinstance(link, str) else link
    run = F.regexp_extract(col, "([0-9]+)[^0-9]*$", 1)
    return (run != "") & F.substring(run, -1, 1).isin("0", "5")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _NON_ALNUM), lambda w: w != "")


def _with_bigrams(words: Column, prefix: str) -> Column:
    n = F.size(words)
    bigrams = F.zip_with(
        F.slice(words, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.concat(F.lit(prefix + "2:"), a, F.lit(" "), b),
    )
    unigrams = F.transform(words, lambda w: F.concat(F.lit(prefix + ":"), w))
    return F.concat(unigrams, F.when(n > 1, bigrams).otherwise(F.array().cast("array<string>")))


def _summary_tokens(texts: DataFrame) -> DataFrame:
    """Per posting, the distinct tokens of its summaries, from (job_link, job_summary) rows.

    Most postings have one text, whose tokens are taken as they are.  Only where
    texts differ are tokens brought together row by row, so that a posting's list
    is bounded by the vocabulary, however many summaries it has.
    """
    ends = texts.groupBy("job_link").agg(F.min("job_summary").alias("job_summary"), F.max("job_summary").alias("_last"))
    tokens = F.array_distinct(_with_bigrams(_words(F.col("job_summary")), "d"))
    single = ends.filter(F.col("job_summary") == F.col("_last")).select("job_link", tokens.alias("tokens"))
    several = ends.filter(F.col("job_summary") != F.col("_last")).select("job_link")
    met = (
        texts.join(several, "job_link", "left_semi")
        .select("job_link", F.explode(tokens).alias("token"))
        .distinct()
        .groupBy("job_link")
        .agg(F.collect_list("token").alias("tokens"))
    )
    return single.unionByName(met)


def _examples(labelled: DataFrame, label_col: str, tokens: DataFrame) -> DataFrame:
    """Labelled postings with the tokens of their ``text`` and their own ``tokens``, if any."""
    none = F.array().cast("array<string>")
    own = F.array_distinct(_with_bigrams(_words(F.col("text")), "t"))
    return labelled.join(tokens, "job_link", "left").select(
        "job_link",
        label_col,
        is_held_out().alias("held_out"),
        F.concat(F.coalesce(own, none), F.coalesce("tokens", none)).alias("tokens"),
    )


def _fit_predict(examples: DataFrame, label_col: str) -> DataFrame:
    """Train on the non-held-out examples and label the held-out ones; the
    held-out labels are dropped before scoring and never reach the model."""
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
    examples, _ = materialize(tf.transform(examples).drop("tokens"), "features")
    train = examples.filter(~F.col("held_out"))
    test = examples.filter(F.col("held_out")).drop(label_col)
    indexer = StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc").fit(train)
    lr = LogisticRegression(maxIter=12, regParam=0.01, family="multinomial", tol=1e-4)
    model = lr.fit(indexer.transform(train))
    scored = model.transform(test)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).select("job_link", "predicted")


def predict_job_level(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Predicted level (Mid senior or Associate) of held-out labelled postings,
    learned from title words, searched position and skills."""
    current = latest_postings(postings).select(
        "job_link",
        strip_ws("job_level").alias("level"),
        F.concat_ws(" ", "job_title", "search_position").alias("text"),
    )
    labelled = current.filter(F.col("level").isin(*LEVELS))
    tokens = posting_skills(postings, skills).groupBy("job_link").agg(
        F.collect_list(F.concat(F.lit("s:"), F.col("skill"))).alias("tokens")
    )
    return _fit_predict(_examples(labelled, "level", tokens), "level")


def predict_work_type(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Predicted work type (Onsite, Hybrid, Remote) of held-out labelled
    postings with a summary, learned from title, position and summary words."""
    current = latest_postings(postings).select(
        "job_link",
        strip_ws("job_type").alias("work_type"),
        F.concat_ws(" ", "job_title", "search_position").alias("text"),
    )
    texts = summaries.filter(strip_ws("job_summary") != "").select("job_link", "job_summary")
    labelled = current.filter(F.col("work_type").isin(*WORK_TYPES)).join(
        texts.select("job_link").distinct(), "job_link", "left_semi"
    )
    return _fit_predict(_examples(labelled, "work_type", _summary_tokens(texts)), "work_type")


def skill_extraction_model(
    postings: DataFrame,
    skills: DataFrame,
    summaries: DataFrame,
    min_links: int = 5,
    min_precision: float = 0.5,
    min_mentions: int = 5,
) -> DataFrame:
    """Skills extracted from the summaries of held-out postings.

    Candidates are the vocabulary skills a summary mentions.  On training
    postings (those with extracted skill lists, not held out), each skill's
    precision is learned: the share of postings mentioning it whose list
    holds it.  A held-out posting is predicted to hold every mentioned skill
    whose precision is at least ``min_precision`` over at least
    ``min_mentions`` training mentions.  Returns (job_link, skill, precision).
    """
    mentioned = skills_from_summaries(summaries, skills, min_links)
    known = posting_skills(postings, skills)
    with_list = known.select("job_link").distinct()
    train = mentioned.join(with_list, "job_link", "left_semi").filter(~is_held_out())
    scored = (
        train.join(known.withColumn("_hit", F.lit(1)), ["job_link", "skill"], "left")
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("mentions"), F.count("_hit").alias("hits"))
        .filter(F.col("mentions") >= min_mentions)
        .withColumn("precision", F.col("hits") / F.col("mentions"))
        .filter(F.col("precision") >= min_precision)
        .select("skill", "precision")
    )
    held = mentioned.filter(is_held_out()).join(
        postings.select("job_link").distinct(), "job_link", "left_semi"
    )
    return held.join(scored, "skill").select("job_link", "skill", "precision")


# Words that mark seniority or career stage rather than the occupation.
SENIORITY_WORDS = (
    "senior", "sr", "junior", "jr", "lead", "principal", "staff", "chief", "head",
    "trainee", "intern", "entry", "level", "mid", "i", "ii", "iii", "iv", "1", "2", "3",
)
# Role words that, written before a comma ("Manager, Payroll Specialist"),
# rank the occupation that follows instead of naming it.
RANK_PREFIXES = ("manager", "director", "supervisor", "head", "lead", "senior", "junior", "staff")


def title_core(title: Column) -> Column:
    """The occupation core of a normalized title: qualifiers after `` - ``,
    ``(`` or ``|`` cut, a leading rank before a comma skipped, the rest cut
    at the first comma or slash, and seniority words removed."""
    cut = F.regexp_replace(title, "\\s+-\\s+.*$|\\s*[(|].*$", "")
    head = F.regexp_extract(cut, "^([^,]*),\\s*(.*)$", 1)
    tail = F.regexp_extract(cut, "^([^,]*),\\s*(.*)$", 2)
    ranked = F.when(head.isin(*RANK_PREFIXES) & (tail != ""), tail).otherwise(cut)
    core = F.regexp_replace(ranked, "\\s*[,/].*$", "")
    words = F.filter(F.split(core, WHITESPACE_CLASS + "+"), lambda w: ~w.isin(*SENIORITY_WORDS) & (w != ""))
    words = F.when(F.try_element_at(words, F.lit(1)) == "of", F.slice(words, 2, F.size(words))).otherwise(words)
    return F.array_join(words, " ")


def title_clusters(postings: DataFrame) -> DataFrame:
    """Occupation clusters of job titles: one row per normalized title with
    its cluster (``title_core``, or the title itself when nothing is left),
    its distinct postings and the cluster's distinct postings."""
    title = normalize_text("job_title")
    rows = (
        postings.filter(F.col("job_link").isNotNull() & (F.col("job_link") != ""))
        .select("job_link", title.alias("title"))
        .filter(F.col("title") != "")
        .withColumn("cluster", title_core(F.col("title")))
        .withColumn("cluster", F.when(F.col("cluster") != "", F.col("cluster")).otherwise(F.col("title")))
    )
    per_title = rows.groupBy("title", "cluster").agg(F.count_distinct("job_link").alias("postings"))
    per_cluster = rows.groupBy("cluster").agg(F.count_distinct("job_link").alias("cluster_postings"))
    return per_title.join(per_cluster, "cluster").select("title", "cluster", "postings", "cluster_postings")


def skills_by_title_cluster(postings: DataFrame, skills: DataFrame, k: int = 10) -> DataFrame:
    """Top k skills per occupation cluster: postings belong to the cluster of
    every title on their rows; counts are distinct postings."""
    title = normalize_text("job_title")
    core = title_core(title)
    pairs = (
        postings.filter(F.col("job_link").isNotNull() & (F.col("job_link") != ""))
        .select("job_link", F.when(core != "", core).otherwise(title).alias("cluster"))
        .filter(F.col("cluster") != "")
        .distinct()
    )
    counts = pairs.join(posting_skills(postings, skills), "job_link").groupBy("cluster", "skill").agg(
        F.count(F.lit(1)).alias("postings")
    )
    ranked = top_k_per_group(counts, ["cluster"], [F.col("postings").desc(), F.col("skill").asc()], k)
    return ranked.select("cluster", F.col("rank").cast("int"), "skill", "postings")
