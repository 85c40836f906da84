"""Language of texts by error-correcting output codes.

Each language has a codeword of +1 and -1 bits. For every bit a binary classifier over hashed
character n-grams tells the languages with +1 from those with -1; its weights are the
log-odds of the n-grams in the two groups. A text gets the language whose codeword has the
smallest loss against the classifiers' margins, so single wrong bits are corrected.

The classifiers need only the n-gram profile of each language, which Spark sums over all
learning rows; nothing is sampled.

Defined results: texts without a letter (null and empty ones too) are `und` with score 0, and
so is every text when there is nothing to learn from; repeated rows each keep their row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
UNKNOWN = "und"
# Up to this many languages every split into two groups gets a bit; beyond, random codewords
ALL_SPLITS = 5
# Two languages whose probabilities differ by less are reported as ambiguous
AMBIGUOUS = 0.2
# ASCII other than letters separates words
_FOLD = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)
_BLANK = 32 << 16 | 32 << 8 | 32
# Bytes of text hashed at once
_CHUNK = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte pairs and triples of a text in lower case."""
    raw = f" {text.lower()} ".encode("utf-8", "surrogatepass")
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(raw), _CHUNK):
        code = _FOLD[np.frombuffer(raw[at : at + _CHUNK + 2], np.uint8)]
        if len(code) < 3:
            break
        pairs = code[:-1] << np.uint32(8) | code[1:]
        triples = pairs[:-1] << np.uint32(8) | code[2:]
        triples = triples[triples != _BLANK]
        half = np.uint32(BUCKETS // 2 - 1)
        counts[: BUCKETS // 2] += np.bincount(pairs * np.uint32(2654435761) >> np.uint32(16) & half, minlength=BUCKETS // 2)
        counts[BUCKETS // 2 :] += np.bincount(triples * np.uint32(2246822519) >> np.uint32(16) & half, minlength=BUCKETS // 2)
    return counts


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; no two rows and no two columns are alike."""
    if languages <= ALL_SPLITS:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        bits = splits[None, :] >> np.arange(languages)[:, None] & 1
        return np.where(bits == 1, 1, -1)
    length = int(np.ceil(10 * np.log2(languages)))
    best, apart = None, -1
    for seed in range(50):
        drawn = np.random.default_rng(seed).choice([-1, 1], (languages, length))
        drawn = drawn[:, np.abs(drawn.sum(axis=0)) < languages]
        nearest = min(int((drawn[i] != drawn[j]).sum()) for i in range(languages) for j in range(i))
        if nearest > apart:
            best, apart = drawn, nearest
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_profiles(cls, languages: list[str], profiles: np.ndarray) -> LanguageModel:
        """`profiles` has a row of n-gram frequencies per language."""
        codes = codewords(len(languages))
        shares = profiles / profiles.sum(axis=1, keepdims=True)
        columns = []
        for bit in codes.T:
            groups = [shares[bit == side].mean(axis=0) + 1e-6 for side in (1, -1)]
            columns.append(np.log(groups[0] / groups[1]))
        return cls(languages, codes, np.array(columns).reshape(-1, profiles.shape[1]).T)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether another one is about as likely."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = np.sqrt(gram_counts(text))
        # evidence grows with the text, but far slower than its n-grams, which depend on each other
        margins = counts @ self.weights / np.sqrt(counts.sum())
        losses = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        # larger margins are surer, so their bits weigh more
        chances = np.exp(losses.min() - losses)
        chances /= chances.sum()
        order = np.argsort(-chances, kind="stable")
        second = chances[order[1]] if len(order) > 1 else 0.0
        return self.languages[order[0]], float(chances[order[0]]), bool(chances[order[0]] - second < AMBIGUOUS)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of `docs` (text, lang) that have both."""

    def profile(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                counts = np.sqrt(gram_counts(text))
                # each text counts alike, however long
                sums[lang] = sums.get(lang, 0) + counts / max(counts.sum(), 1)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "total": total[used]})

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = (
        known.mapInPandas(profile, "lang string, bucket int, total double")
        .groupBy("lang", "bucket")
        .agg(F.sum("total").alias("total"))
        .toPandas()  # at most BUCKETS rows per language
    )
    languages = sorted(rows["lang"].unique())
    profiles = np.zeros((len(languages), BUCKETS))
    profiles[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), rows["bucket"].to_numpy(int)] = rows["total"]
    return LanguageModel.from_profiles(languages, profiles) if languages else LanguageModel([], np.empty((0, 0)), np.empty((0, 0)))


def predict_languages(docs: DataFrame, model: LanguageModel, keep: Iterable[str | Column] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of `docs` with lang_pred, score and ambiguous."""
    kept = docs.select(*keep, F.col("text").alias("_text"))
    names = [f.name for f in kept.schema.fields[:-1]]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(t) for t in batch["_text"]], columns=["lang_pred", "score", "ambiguous"])
            yield pd.concat([batch[names], found], axis=1)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInPandas(predict, f"{fields}, lang_pred string, score double, ambiguous boolean")
