"""Toxicity of texts: boosted trees over dense features, with isotonic calibration.

The features are rates over the whole text: hits of a lexicon, how near they stand to a word
that addresses the reader, capitals, exclamation marks and words with letters replaced by
digits or signs. The lexicon is learned: words and word beginnings far more frequent in toxic
than in clean texts, each weighted by its log-odds.

Lexicon, trees and calibration are fitted on at most `MAX_LEARNING_ROWS` labelled rows, those
with the smallest hashed ids; every document is scored.

Defined results: a null or empty text has all features 0 and the score of such a text; without
labels of both classes every score is 0; repeated rows each keep their row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.work import settle

MAX_LEARNING_ROWS = 20_000
# Share of the learning rows that calibrate the trees' scores instead of growing them
CALIBRATION_SHARE = 0.25
TREES, DEPTH = 20, 3

# Word beginnings of these lengths can enter the lexicon, besides whole words
STEMS = (5, 6, 7, 8)
LEXICON_SIZE = 3_000
# A term needs this many toxic texts, and this log-odds ratio
LEAST_TEXTS = 4
LEAST_WEIGHT = 2.0
STRONG_WEIGHT = 3.5
# Words that address the reader (English, German, French, Spanish)
ADDRESS = "you your yours u ur du dich dir dein deine ihr euch tu te toi vous votre tes tus usted ustedes ti".split()
# Characters within which a term counts as aimed at the reader
NEAR = 40

FEATURES = (
    "hits strong_hits hit_rate strong_rate weight_rate distinct_terms top_weight near_address "
    "capitals exclamations obfuscated log_length".split()
)
_FOLD = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_LETTER = bytes(b for b in range(256) if not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128))
_OBFUSCATED = re.compile(r"(?<![^\W\d_])[A-Za-z]+[0-9@$!*][A-Za-z0-9@$!*]*[A-Za-z]")
_PLAIN = str.maketrans("013457@$!", "oieastasi", "*")


def folded(text: str) -> str:
    """Lower-case text with a blank for each character that is no letter; one character per byte."""
    return f" {text.lower().encode('utf-8', 'surrogatepass').translate(_FOLD).decode('latin-1')} "


@dataclass
class Lexicon:
    """Terms and weights. A term starts with a blank; a whole word also ends with one."""

    terms: dict[str, float]

    def automaton(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for word in ADDRESS:
            finder.add_word(f" {word} ", (f" {word} ", None))
        for term, weight in self.terms.items():
            finder.add_word(term, (term, weight))
        finder.make_automaton()
        return finder


def text_features(text: str | None, finder: ahocorasick.Automaton) -> list[float]:
    """The values of FEATURES for one text."""
    if not text:
        return [0.0] * len(FEATURES)
    line = folded(text)
    disguised = _OBFUSCATED.findall(text)
    if disguised:
        line += folded(" ".join(word.translate(_PLAIN) for word in disguised))
    # several terms can match in one word; its heaviest counts
    words: dict[int, tuple[float, str]] = {}
    addressed = []
    for end, (term, weight) in finder.iter(line):
        start = end - len(term) + 1
        if weight is None:
            addressed.append(start)
        elif weight > words.get(start, (0.0, ""))[0]:
            words[start] = weight, term
    raw = text.encode("utf-8", "surrogatepass")
    letters = max(len(raw.translate(None, _NOT_LETTER)), 1)
    weights = np.array([w for w, _ in words.values()])
    strong = int((weights >= STRONG_WEIGHT).sum())
    near = 0
    if addressed and words:
        places, at = np.array(addressed), np.array(list(words))
        after = np.searchsorted(places, at)
        gap = np.minimum(
            np.abs(places[np.minimum(after, len(places) - 1)] - at), np.abs(places[np.maximum(after - 1, 0)] - at)
        )
        near = int((gap <= NEAR).sum())
    per = 1000 / letters
    return [
        float(np.log1p(len(words))),
        float(np.log1p(strong)),
        len(words) * per,
        strong * per,
        float(weights.sum()) * per,
        float(len({t for _, t in words.values()})),
        float(weights.max(initial=0.0)),
        near / max(len(words), 1),
        len(raw.translate(None, _NOT_CAPITAL)) / letters,
        text.count("!") * per,
        len(disguised) * per,
        float(np.log(letters)),
    ]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms far more frequent in toxic than in clean rows of `labelled` (text, toxic)."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen: dict[str, int] = {}
                for word in folded(text or "").split():
                    if len(word) > 2:
                        seen[word] = seen.get(word, 0) + 1
                for word, times in seen.items():
                    entry = counts.setdefault(word, [0, 0, 0])
                    entry[0 if toxic else 1] += min(times, 3)
                    entry[2] += bool(toxic)
            yield pd.DataFrame(
                [(w, *c) for w, c in counts.items()], columns=["word", "toxic", "clean", "toxic_texts"]
            )

    sizes = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = labelled.select("text", "toxic").mapInPandas(count, "word string, toxic long, clean long, toxic_texts long")
    stems = F.array(
        F.concat(F.lit(" "), "word", F.lit(" ")),
        *[F.when(F.length("word") >= n, F.concat(F.lit(" "), F.substring("word", 1, n))) for n in STEMS],
    )
    odds = F.log((F.col("toxic") + 0.5) / sizes[0]) - F.log((F.col("clean") + 0.5) / sizes[1])
    terms = (
        words.select(F.explode(F.array_compact(stems)).alias("term"), "toxic", "clean", "toxic_texts")
        .groupBy("term")
        .agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "toxic_texts")])
        .where(F.col("toxic_texts") >= LEAST_TEXTS)
        .withColumn("weight", odds)
        .where(F.col("weight") >= LEAST_WEIGHT)
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term")
        .limit(LEXICON_SIZE)
    )
    return Lexicon({r["term"]: r["weight"] for r in terms.select("term", "weight").collect()})


def with_features(docs: DataFrame, lexicon: Lexicon, keep: Iterable[str | Column]) -> DataFrame:
    """The `keep` columns of `docs` and an array column `features`."""
    kept = docs.select(*keep, F.col("text").alias("_text"))
    names = [f.name for f in kept.schema.fields[:-1]]

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = lexicon.automaton()
        for batch in batches:
            found = pd.Series([text_features(t, finder) for t in batch["_text"]], index=batch.index, dtype=object)
            yield batch[names].assign(features=found)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInPandas(measure, f"{fields}, features array<double>")


class ToxicityModel:
    """Lexicon, trees and calibration; `score` adds a column `score` from 0 to 1."""

    def __init__(self, lexicon: Lexicon, trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LEARNING_ROWS) -> ToxicityModel:
        """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic); null labels are left out."""
        picked = (
            labels.where("toxic is not null")
            .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "toxic")
            .limit(max_rows)
        )
        # at most `max_rows` pairs of numbers, so the texts stay where they are
        labelled = settle(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "toxicity-learning")
        if labelled.select("toxic").distinct().count() < 2:
            return cls(Lexicon({}), None, None)
        lexicon = learn_lexicon(labelled)
        calibrating = F.abs(F.xxhash64("doc_id", F.lit("calibration"))) % 100 < int(100 * CALIBRATION_SHARE)
        rows = with_features(labelled, lexicon, ["toxic", calibrating.alias("calibrating")])
        rows = settle(rows, "toxicity-features").withColumn("vector", array_to_vector("features")).cache()
        growing = rows.where("not calibrating")
        if growing.select("toxic").distinct().count() < 2:
            growing = rows
        trees = GBTClassifier(
            featuresCol="vector", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, checkpointInterval=-1
        ).fit(growing)
        held = rows.where("calibrating")
        held = held if held.select("toxic").distinct().count() == 2 else rows
        scored = trees.transform(held).select("toxic", vector_to_array("probability")[1].alias("raw"))
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(scored)
        rows.unpersist()
        return cls(lexicon, trees, calibration)

    def score(self, docs: DataFrame, keep: Iterable[str | Column] = ("doc_id",)) -> DataFrame:
        """The `keep` columns of `docs` with the score of its text."""
        if self.trees is None:
            return docs.select(*keep, F.lit(0.0).alias("score"))
        rows = with_features(docs, self.lexicon, keep)
        names = [c for c in rows.columns if c != "features"]
        scored = self.trees.transform(rows.withColumn("vector", array_to_vector("features")))
        scored = scored.select(*names, vector_to_array("probability")[1].alias("raw"))
        calibrated = self.calibration.setPredictionCol("calibrated").transform(scored)
        # the trees' own score orders texts that share a calibrated step
        blended = 0.99 * F.col("calibrated") + 0.01 * F.col("raw")
        return calibrated.select(*names, F.greatest(F.lit(0.0), F.least(F.lit(1.0), blended)).alias("score"))
