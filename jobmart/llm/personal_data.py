"""Personal data: find it by pattern, then the words that give it away.

Email and IP addresses, payment card and phone numbers are found by pattern.
Each distinct value is a protected entity.  A word beside it can identify it
too, such as the name of an address's owner.  How surely a word discloses one is
estimated from the corpus: the share of the word's texts in which it stands
beside an entity, less what chance may have added where texts are few.  A word
beside many different entities, such as "phone", singles out none of them.
Neither depends on how large the rest of the corpus is.  Words above the
thresholds are generalised or removed wherever they stand in a text with the
entity.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.operators.joins import checked_broadcast_join

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: the others can't match
# where that one fails, and long runs stay linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word may hold hyphens and apostrophes; they separate its parts.
WORD = re.compile(r"[^\s!-&(-,./:-@\[-`{-~«»¿¡“”„…–—]+")
PART = re.compile(r"[^'’‘-]+")
# Their function words, such as "at", identify nobody; capitalised ones may ("Will").
LANGUAGES = ("english", "french", "german", "spanish")
SPANS = "array<struct<kind:string,start:int,end:int>>"
FLUSH_TERMS = 200_000


@dataclass(frozen=True)
class Disclosure:
    """When a word gives away the entity that it stands beside."""

    words: int = 4  # looked at on either side of an entity
    company: float = 0.5  # least share of an entity's texts in which the word stands beside it
    crowd: int = 20  # different entities from which a word beside them identifies none
    generalise: float = 0.5  # sure share of a word's texts from which it is generalised
    remove: float = 0.8  # and from which it is removed


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every address and number, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text) if "." in text else ():
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _term(word: str) -> str:
    return word.lower().strip("'’‘-")


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with blanks in place of its entities, as long as before."""
    parts, done = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        if end > done:
            parts += [text[done:start], " " * (end - max(start, done))]
            done = end
    return "".join(parts) + text[done:]


def _surroundings(
    text: str, spans: list[tuple[str, int, int]], n_words: int, function_words: frozenset[str]
) -> list[tuple[str, str]]:
    """The distinct (entity, term) of the words beside each entity.  Function
    words and words that are part of an entity themselves are left out."""
    words = [(m.start(), "" if m[0] in function_words else _term(m[0])) for m in WORD.finditer(_without(text, spans))]
    starts = [start for start, _ in words]
    found = set()
    for kind, start, end in spans:
        value = text[start:end].lower()
        entity = f"{kind}:{value if kind in ('email', 'ip') else _digits(value)}"
        behind, ahead = bisect_left(starts, start), bisect_left(starts, end)
        beside = words[max(0, behind - n_words) : behind] + words[ahead : ahead + n_words]
        found.update((entity, term) for _, term in beside if term)
    return sorted(found)


def _places(text: str, terms: dict[str, str]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every place of the terms outside of entities, also
    as parts of longer words.  ``terms`` maps each term to its kind."""
    longest = max(len(PART.findall(term)) for term in terms)
    found = []
    for word in WORD.finditer(_without(text, pattern_spans(text))):
        parts = [(m.start(), m.end()) for m in PART.finditer(word[0])]
        first = 0
        while first < len(parts):
            for last in range(min(len(parts), first + longest) - 1, first - 1, -1):
                start, end = parts[first][0], parts[last][1]
                kind = terms.get(word[0][start:end].lower())
                if kind:
                    found.append((kind, word.start() + start, word.start() + end))
                    first = last
                    break
            first += 1
    return sorted(found)


def _as_rows(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def _scan(documents: DataFrame, n_words: int) -> DataFrame:
    """(id, version, spans, near) of every text, in one pass over the texts."""
    function_words = frozenset(w for x in LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(x))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            spans = [pattern_spans(text) for text in texts]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "version": batch["version"],
                    "spans": [_as_rows(found) for found in spans],
                    "near": [
                        [{"entity": x, "term": t} for x, t in (_surroundings(text, found, n_words, function_words) if found else ())]
                        for text, found in zip(texts, spans)
                    ],
                }
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInPandas(scan, f"id {kind}, version long, spans {SPANS}, near array<struct<entity:string,term:string>>")


def _term_documents(documents: DataFrame) -> DataFrame:
    """(term, documents): in how many texts each word occurs, counted ahead in
    every task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update({_term(word) for word in set(WORD.findall(text or ""))})
                if len(seen) >= FLUSH_TERMS:
                    yield pd.DataFrame(seen.items(), columns=["term", "documents"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["term", "documents"])

    return documents.select("text").mapInPandas(count, "term string, documents long")


def _sure_share(part: Column, whole: Column) -> Column:
    """The lower end of Wilson's interval, one standard error wide, for the share
    that ``part`` of ``whole`` is a sample of."""
    share, spread = part / whole, 1 / whole
    return (share + spread / 2 - F.sqrt(share * (1 - share) * spread + spread * spread / 4)) / (1 + spread)


def _revealing_terms(scanned: DataFrame, near: DataFrame, documents: DataFrame, rule: Disclosure) -> DataFrame:
    """(entity, term, disclosed) of the words that give an entity away."""
    together = stored(near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")), "personal-terms")
    count_texts = lambda key: near.select(key, "id", "version").distinct().groupBy(key).agg(F.count(F.lit(1)).alias(f"with_{key}"))
    entities = together.groupBy("term").agg(F.count(F.lit(1)).alias("entities")).filter(F.col("entities") < rule.crowd)
    beside = count_texts("term").withColumnRenamed("with_term", "beside")
    with_term = _term_documents(documents).groupBy("term").agg(F.sum("documents").alias("with_term"))
    # A word joined to a number is a word of its own only once the number is taken out.
    known = F.greatest(F.coalesce("with_term", F.lit(0)), F.col("beside"))
    terms = (
        entities.join(beside, "term").join(with_term, "term", "left").select("term", _sure_share(F.col("beside"), known).alias("disclosed"))
    )
    # What any text discloses, a word must exceed.
    anyway = scanned.agg(F.avg((F.size("spans") > 0).cast("int"))).first()[0] or 0.0
    return (
        together.join(count_texts("entity"), "entity")
        .filter(F.col("both") >= rule.company * F.col("with_entity"))
        .join(terms.filter((F.col("disclosed") >= rule.generalise) & (F.col("disclosed") > anyway)), "term")
        .select("entity", "term", "disclosed")
    )


def _revealing_places(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, version, words): the places of each text's ``terms`` in all of it."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [
                _as_rows(_places(text, {t["term"]: t["kind"] for t in terms}))
                for text, terms in zip(batch["text"], batch["terms"])
            ]
            yield pd.DataFrame({"id": batch["id"], "version": batch["version"], "words": places})

    keyed = documents.withColumn("_id", F.xxhash64("id"))  # a null id has a hash too
    texts = checked_broadcast_join(keyed, terms.withColumn("_id", F.xxhash64("id")).drop("id"), ["_id", "version"])
    kind = documents.schema["id"].dataType.simpleString()
    found = texts.select("id", "version", "text", "terms").mapInPandas(find, f"id {kind}, version long, words {SPANS}")
    return found.groupBy("id", "version").agg(F.first("words").alias("words"))


def find_personal_data(
    documents: DataFrame, rule: Disclosure = Disclosure(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, version, spans) of every text; spans are (kind, start, end) in code points.

    Kinds are email, ip, card, phone, then "general" and "remove" for words
    that give such a value away.  ``version`` is a hash of the text and tells
    rows with the same id apart.  A null text counts as empty and has no spans.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    scanned = stored(_scan(rows, rule.words), "personal-spans")
    near = scanned.select("id", "version", F.explode("near").alias("x")).select("id", "version", "x.*").distinct()
    revealing = _revealing_terms(scanned, near, rows, rule)
    action = F.when(F.col("disclosed") >= rule.remove, "remove").otherwise("general")
    terms = (
        checked_broadcast_join(near, revealing, ["entity", "term"])
        .groupBy("id", "version", "term")
        .agg(F.max("disclosed").alias("disclosed"))
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("term", action.alias("kind"))).alias("terms"))
    )
    words = _revealing_places(rows, terms)
    joined = scanned.join(
        words.select(F.col("id").alias("_id"), F.col("version").alias("_version"), "words"),
        F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")),
        "left",
    )
    spans = F.concat("spans", F.coalesce("words", F.array().cast(SPANS)))
    return joined.select(F.col("id").alias(id_col), "version", spans.alias("spans"))


def spans_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of the spans, comma-joined; only those of ``kinds`` if given."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _mask(text: str, spans: list) -> str:
    """The text with spans replaced by what they are; overlapping ones, as a
    whole, by the first of them."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            word = text[span["start"] : span["end"]]
            label = {"remove": "", "general": "[NAME]" if word[:1].isupper() else "[WORD]"}
            parts += [text[done : span["start"]], label.get(span["kind"], f"[{span['kind'].upper()}]")]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def sanitise(documents: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with the spans of ``found`` masked in their texts; texts
    without any, nulls included, stay as they are, and so do all other columns."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None else _mask(t, s) for t, s in zip(texts, spans)], dtype=object)

    some = (
        found.filter(F.size("spans") > 0)
        .groupBy(F.col(id_col).alias("_id"), F.col("version").alias("_version"))
        .agg(F.first("spans").alias("_spans"))
    )
    keyed = documents.withColumns({"_id": F.col(id_col), "_version": F.xxhash64(text_col)})
    joined = checked_broadcast_join(keyed, some, ["_id", "_version"], "left")
    return joined.withColumn(text_col, masked(F.col(text_col), F.col("_spans"))).select(*documents.columns)
