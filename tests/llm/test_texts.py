"""Personal data, quality rules and quality classes of whole texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmart.llm import host_rules, personal_data, site_quality, storage

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    odd = [int(d) for d in digits[::-1]]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(odd)) % 10 == 0


def _expected_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and _luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                out.append((kind, *m.span()))
    return out


# made-up addresses and numbers
TRICKY = [
    "a@b.c@d.e.f g@@h.i", "x@y x@y. x@y.z.", "..@a.b", "1.2.3.4.5.6.7.8", "256.1.1.1 1.1.1.0255 001.002.003.004", "1.2.3",
    "4111 1111-1111 1111 and 4111111111111112", "4111  1111 1111 1111", "+1 (234) 567-8901x +1+12345678", "+12 3", "٣٣.1.1.1.1",
    "a" * 5000 + "@" + "1" * 3000, "4242424242424242 4242424242424242", "é@é.é me@exämple.com \U0001f600 u@v.w",
]


@pytest.mark.parametrize("text", TRICKY)
def test_spans_of_tricky_texts(text):
    assert personal_data.pattern_spans(text) == _expected_spans(text)


def test_personal_data_of_all_texts(any_documents):
    found = personal_data.find_personal_data(any_documents).withColumn("base", personal_data.spans_text("spans", personal_data.KINDS))
    got = {r.doc_id: r.base for r in found.collect()}
    rows = any_documents.select("doc_id", "text").collect()
    assert got == {r.doc_id: ",".join(f"{k}:{s}:{e}" for k, s, e in _expected_spans(r.text)) for r in rows}


def test_words_that_give_an_address_away_are_masked(spark):
    # a made-up person who is named beside their address only
    rows = [(i, f"word{i} from Zebulon at z.q@example.com with item {i}", "keep") for i in range(6)]
    rows += [(100 + i, f"text {i} from many with item and word", "keep") for i in range(60)] + [(999, None, "keep")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs)
    masked = {r.doc_id: r for r in personal_data.sanitise(docs, found).collect()}
    assert masked[0].text == "word0 from  at [EMAIL] with item 0"
    assert masked[100].text == rows[6][1] and masked[999].text is None and masked[5].spans == "keep"
    assert len(masked) == len(rows)


def test_names_beside_rare_addresses_are_masked(spark):
    # made-up people, each named beside an address that occurs once or twice
    rows = [(1, "many words from Zebulon at z.q@example.com with text"), (2, "text from Quark at q@example.com and item")]
    rows += [(3, "many words by Quark at q@example.com with text")]
    rows += [(10 + i, f"person Kim at k{i}@example.com and text") for i in range(5)]
    rows += [(100 + i, "many words from by at with text and item person") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.sanitise(docs, personal_data.find_personal_data(docs)).collect()}
    assert masked[1] == "many words from [NAME] at [EMAIL] with text"
    assert masked[2] in ("text from  at [EMAIL] and item", "text from [NAME] at [EMAIL] and item")
    assert all("Kim" not in masked[10 + i] and "person" in masked[10 + i] for i in range(5))
    assert masked[100] == rows[-1][1]


def test_names_are_masked_in_the_whole_text(spark):
    # made-up people with short and joined names, named again far from their address
    far = "with item and text " * 10
    names = ["Lee", "O'Neil", "Anne-Marie", "Zebulon"]
    rows = [(i, f"{far}by {n} at {i}@example.com {far}and {n}'s item, {n.upper()}.") for i, n in enumerate(names)]
    rows += [(100 + i, "text by many with item and word") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.sanitise(docs, personal_data.find_personal_data(docs)).collect()}
    assert [masked[i] for i in range(4)] == [f"{far}by [NAME] at [EMAIL] {far}and [NAME]'s item, [NAME]."] * 4


@pytest.mark.parametrize("n_others", [1_000, 100_000])
def test_rare_ordinary_words_stay_in_a_corpus_of_any_size(spark, n_others):
    # made-up people named beside an address only, and ordinary words that stand beside one by chance
    rows = [(f"from Zeb{i}o at z{i}@example.com with granite{i} text", True) for i in range(40) for _ in range(1 + i % 3)]
    rows += [(f"text with granite{i} and item", False) for i in range(40) for _ in range(6)]
    planted = spark.createDataFrame(rows, "text string, named boolean")
    others = spark.range(n_others).select(F.concat(F.lit("many words from at with text and item "), "id").alias("text"), F.lit(False).alias("named"))
    docs = planted.unionByName(others).withColumn("doc_id", F.xxhash64("text", F.monotonically_increasing_id()))
    docs = storage.stored(docs, "planted")
    masked = personal_data.sanitise(docs, personal_data.find_personal_data(docs)).filter("named").collect()
    assert len(masked) == sum(named for _, named in rows)
    assert all("Zeb" not in r.text and "granite" in r.text and "with" in r.text for r in masked)


def test_overlapping_spans_are_masked_as_a_whole(spark):
    # a made-up number that runs into a made-up address
    docs = spark.createDataFrame([(1, "Tel +49 30 1234567 007bond@x.com now")], "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    assert personal_data.sanitise(docs, found).first().text == "Tel [PHONE] now"


def test_no_documents(no_documents, spark):
    assert personal_data.find_personal_data(no_documents).count() == 0
    assert host_rules.judge_documents(no_documents).count() == 0


def _expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    failed = n < 20 or 100 * len(repeated) > 30 * n
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_rule_counts_match_a_plain_count(any_documents):
    judged = host_rules.judge_documents(any_documents).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged}
    assert got == {r.doc_id: _expected_counts(r.text) for r in any_documents.select("doc_id", "text").collect()}
    assert not any(r.kept and r.base_failed for r in judged)


def test_hosts_that_mostly_fail_are_dropped_and_sparse_ones_are_not(spark):
    hosts = [("bad", True)] * 45 + [("bad", False)] * 5 + [("new", True)] + [(f"h{i % 10}", i % 7 == 0) for i in range(1000)]
    judged = spark.createDataFrame(hosts, "host string, failed boolean")
    verdicts = {r.host: r.host_failed for r in host_rules.host_verdicts(judged, host_rules.RuleLimits()).collect()}
    assert verdicts["bad"] and not verdicts["new"] and not verdicts["h0"]


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = site_quality.classify_quality(docs, labels.filter(~held_out)).join(labels.filter(held_out), "doc_id")
    right = scored.groupBy(labels["quality"]).agg(
        F.avg(F.when(F.col("kept"), 1.0).otherwise(0.0)).alias("kept")
    )
    kept = {r[0]: r["kept"] for r in right.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_quality_of_odd_texts(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 1), (10, 1), (8, 0), (9, 0), (12, 0), (None, 1), (6, None)], "doc_id long, quality int")
    rows = site_quality.classify_quality(odd_documents, labels).collect()
    assert sorted(r.doc_id for r in rows) == list(range(odd_documents.count()))
    assert all(0 <= r.quality <= 1 for r in rows)


def test_a_good_site_lifts_a_doubtful_document(spark):
    # the same middling text on a site of good and on one of bad texts; made up
    good = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "good") for i in range(200)]
    bad = [(1000 + i, "spam spam " * 30, "bad") for i in range(200)]
    middling = " ".join(f"m{j % 12}" for j in range(60))
    docs = spark.createDataFrame(good + bad + [(5000, middling, "good"), (5001, middling, "bad")], "doc_id long, text string, source string")
    labels = docs.filter("doc_id < 5000").selectExpr("doc_id", "int(source = 'good') AS quality")
    got = {r.doc_id: r for r in site_quality.classify_quality(docs, labels, levels=["source"]).collect()}
    assert got[5000].evidence == got[5001].evidence and got[5000].quality > got[5001].quality
