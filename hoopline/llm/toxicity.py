"""Toxicity: a weighted lexicon, learned from labels and matched by an Aho-Corasick automaton.

Texts are folded first: compatibility forms, homoglyphs from other scripts and digits or signs written
for letters all become plain letters, so disguised spellings meet the same entries. Entries are whole
words or word beginnings. Where an entry stands inside an exception phrase it does not count. The
weights found, as a sum and relative to the length of the text, give the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.staging import stored

#: Letters of other scripts, and digits and signs, that are read as a Latin letter.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнαεορτυικνχ", "aeopcyxijsdhkmtbhaeoptuikvx", strict=True))
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
_FOLD = str.maketrans(LOOKALIKES)
_DISGUISED = re.compile(r"(?<=[^\W\d_])[013457@$!|]+(?=[^\W\d_])|(?<!\S)[013457@$!|]+(?=[^\W\d_]{2})")
_MIXED = re.compile(r"(?<![^\W_])(?<![@$!|])[^\W_013457]*+[013457@$!|](?:[^\W_]|[@$!|])*+")
_LETTER = re.compile(r"[^\W\d_]")
_GAPS = re.compile(r"[^\w]+|_+")

#: Lengths of the word beginnings that may become entries.
BEGINNINGS = (4, 5, 6, 7, 8)


def undisguise(text: str) -> str:
    """Letters for the digits and signs that are likely to stand for them in any text."""
    return _DISGUISED.sub(lambda found: found[0].translate(DISGUISES), text)


def fold(text: str | None, read: Callable[[str], str] | None = None) -> str:
    """A text as its words in plain lower-case letters, each with a space on both sides; null is empty.

    ``read`` decides on the words that hold digits or signs, if it is given; see ``known_spelling``.
    """
    text = unicodedata.normalize("NFKC", text or "").lower().translate(_FOLD)
    text = _MIXED.sub(lambda found: read(found[0]), text) if read else undisguise(text)
    return f" {_GAPS.sub(' ', text).strip()} "


def known_spelling(machine: ahocorasick.Automaton) -> Callable[[str], str]:
    """Reads a word that holds digits or signs in the first way that meets an entry.

    The likely reading comes first, then the word as written, then a letter for every digit and sign, with
    and without exclamation marks around the word. If none meets an entry, the likely reading stands.
    """

    @lru_cache(100_000)
    def read(word: str) -> str:
        likely = undisguise(word)
        if _LETTER.search(word) and len(machine):
            for form in (likely, word, *(w.translate(DISGUISES) for w in (word, word.rstrip("!|"), word.strip("!|")))):
                if any(weight for _, (_, weight) in machine.iter(f" {_GAPS.sub(' ', form).strip()} ")):
                    return form
        return likely

    return read


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights (" idiot " is a word, " idio" a beginning), exception phrases, and the
    logistic weights of intercept, sum and share."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, float, float] = (-2.0, 1.0, 0.5)

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            machine.add_word(phrase, (len(phrase), 0.0))
        if len(machine):
            machine.make_automaton()
        return machine

    def measures(self, text: Column) -> Column:
        """Array of two numbers: log of the weights found, and of their share in the text's words."""
        lexicon = self

        @F.pandas_udf("array<double>")
        def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            machine = lexicon.automaton()
            read = known_spelling(machine)
            for texts in batches:
                yield pd.Series([lexicon.found(machine, fold(t, read)) for t in texts])

        return measure(text.cast("string"))

    @staticmethod
    def found(machine: ahocorasick.Automaton, folded: str) -> list[float]:
        total, hits = 0.0, list(machine.iter(folded)) if len(machine) else []
        excused = [(end - length + 1, end) for end, (length, weight) in hits if not weight]
        last = {}
        for end, (length, weight) in hits:
            start = end - length + 1
            if weight and not any(a <= start and end <= b for a, b in excused):
                last[start] = max(weight, last.get(start, 0.0))  # a word counts once, by its heaviest entry
        total = sum(last.values())
        return [math.log1p(total), math.log1p(1000 * total / folded.count(" "))]

    def score(self, text: Column) -> Column:
        """The chance that a text is toxic, 0 to 1."""
        base, by_sum, by_share = self.curve
        seen = self.measures(text)
        return F.aggregate(
            F.zip_with(seen, F.array(F.lit(by_sum), F.lit(by_share)), lambda x, w: x * w), F.lit(base), lambda a, x: a + x,
            lambda z: 1 / (1 + F.exp(-z)),
        )


def term_counts(sample: DataFrame) -> DataFrame:
    """term, toxic and clean: in how many distinct texts of each label a word or beginning stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                words = set(fold(text).split())
                terms = {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) > n}
                seen[int(label)].update(terms)
            terms = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    partial = sample.mapInPandas(count, "term string, toxic bigint, clean bigint")
    return partial.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def phrase_counts(sample: DataFrame, weights: dict[str, float]) -> DataFrame:
    """phrase, toxic and clean: texts in which an entry's word stands beside a certain neighbour."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = Lexicon(weights).automaton()
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                folded, phrases = fold(text), set()
                for end, (length, _) in machine.iter(folded) if len(machine) else ():
                    start = end - length + 1
                    stop = folded.find(" ", start + 1)
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
                    phrases |= {folded[a : b + 1] for a, b in ((before, stop), (start, after)) if a >= 0 and b >= 0}
                rows += [(p, int(label), 1 - int(label)) for p in phrases]
            yield pd.DataFrame(rows, columns=["phrase", "toxic", "clean"])

    partial = sample.mapInPandas(count, "phrase string, toxic bigint, clean bigint")
    return partial.groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_lexicon(labelled: DataFrame, sample_rows: int = 20_000, entries: int = 2_000, support: int = 5) -> Lexicon:
    """Learn from rows of text and label (1: toxic), at most about ``sample_rows`` distinct texts.

    An entry stands in ``support`` toxic texts or more and is at least twenty times as likely there as in
    clean ones; ``entries`` bounds their number. Phrases that hold an entry and are usual in clean texts
    become exceptions. Without rows of both labels the lexicon is empty and every text scores low.
    """
    rows = labelled.where("label is not null").select("text", F.col("label").cast("int")).distinct()
    sample = stored(rows, "labelled-texts")
    n = sample.count()
    if n > sample_rows:
        sample = sample.sample(sample_rows / n, seed=7)
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    ranked = term_counts(sample).where(F.col("toxic") >= support).withColumn("weight", odds)
    ranked = ranked.where(F.col("weight") >= math.log(20)).orderBy(F.desc("toxic"), F.length("term"), "term")
    weights: dict[str, float] = {}
    for row in ranked.limit(entries).toLocalIterator():
        heads = [row.term[: n + 1] for n in BEGINNINGS if n + 1 < len(row.term)]
        if max((weights.get(h, 0.0) for h in heads), default=0.0) < row.weight:
            weights[row.term] = row.weight
    usual = phrase_counts(sample, weights).where((F.col("clean") >= 2) & (F.col("clean") > 4 * F.col("toxic")))
    phrases = tuple(r.phrase for r in usual.orderBy(F.desc("clean"), "phrase").limit(entries).toLocalIterator())
    lexicon = Lexicon(weights, phrases)
    measured = sample.select("label", array_to_vector(lexicon.measures(F.col("text"))).alias("features"))
    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(stored(measured, "measured"))
    return Lexicon(weights, phrases, (float(fitted.intercept), *map(float, fitted.coefficients)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per document: doc_id and score, the chance that its text is toxic.

    Whole texts are read; null and empty ones score as texts without a match. Repeated rows are scored
    alike, a null doc_id stays null, an empty table gives no rows, and other columns are ignored.
    """
    return docs.select("doc_id", lexicon.score(F.col("text")).alias("score"))


def keep_civil(docs: DataFrame, lexicon: Lexicon, most: float = 0.5) -> DataFrame:
    """The documents scored below ``most``, with all their columns."""
    return docs.where(lexicon.score(F.col("text")) < most)
