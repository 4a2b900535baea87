"""Language identification in two steps: the family first, then the language in it.

Texts become counts of hashed letter trigrams. Linear support vector machines
tell each family from the rest; within the best family, one machine for each
pair of languages votes. The machines are fitted on the driver from a bounded
sample of labelled texts and travel with the tasks that score the documents.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Families of closely related languages, by ISO 639-1 code. Other languages are families of their own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr uz".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
}

#: Labelled texts that the machines are fitted on, over all languages, if each then gets at least ``LEAST_TEXTS``.
SAMPLE_TEXTS = 1000
#: Texts of each language that the machines are fitted on at least, if it has as many.
LEAST_TEXTS = 10
#: Hashed trigrams that are told apart.
FEATURES = 4096
#: Bytes of a text that are counted at once.
_PART = 1_000_000

UNKNOWN = "und"

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str) -> np.ndarray | None:
    """A unit vector of trigram counts, damped by their logarithm; None for a text without a letter."""
    if not any(map(str.isalpha, text)):
        return None
    raw = b" " + text.lower().encode().translate(_LETTERS) + b" "
    counts = np.zeros(FEATURES)
    for k in range(0, len(raw) - 2, _PART):
        b = np.frombuffer(raw, np.uint8, min(_PART + 2, len(raw) - k), k).astype(np.uint32)
        grams = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        grams = grams[(b[1:-1] != 32) | (b[:-2] != 32)]
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
    counts = np.log1p(counts)
    return counts / np.linalg.norm(counts)


class Model:
    """Fitted machines: one per family, and one per pair of languages of a family."""

    def __init__(self, langs: list[str], rows: np.ndarray) -> None:
        self.family_of = {lang: next((f for f, own in FAMILIES.items() if lang in own), lang) for lang in sorted(set(langs))}
        labels = np.array(langs)
        families = np.array([self.family_of[x] for x in langs])
        self.families = sorted(set(self.family_of.values()))
        self.by_family = np.stack([_fit(rows, families == f) for f in self.families])
        self.pairs = {}
        for f in self.families:
            for a, b in combinations([x for x, own in self.family_of.items() if own == f], 2):
                own = (labels == a) | (labels == b)
                self.pairs[a, b] = _fit(rows[own], labels[own] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1."""
        row = features(text or "")
        if row is None:
            return UNKNOWN, 0.0
        row = np.append(row, 1)
        margins = self.by_family @ row
        best = int(np.argmax(margins))
        own = [x for x, f in self.family_of.items() if f == self.families[best]]
        votes, sure = dict.fromkeys(own, 0.0), dict.fromkeys(own, _chance(margins[best]))
        for (a, b), weights in self.pairs.items():
            if a in votes and b in votes:
                chance = _chance(weights @ row)
                votes[a if chance >= 0.5 else b] += 1
                sure[a], sure[b] = min(sure[a], chance), min(sure[b], 1 - chance)
        lang = max(own, key=lambda x: (votes[x], sure[x]))
        return lang, float(sure[lang])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> Model | None:
    """Machines fitted on about ``sample_texts`` different texts, equally many of each language.

    A language's texts are those with the smallest hashes, so every language has
    some, however many texts or languages there are. Rows with a NULL language or a
    text without a letter teach nothing. Without any other row there is no model
    (None).
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not sizes:
        return None
    each = max(LEAST_TEXTS, sample_texts // len(sizes))
    limit = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], _hash_limit(r["n"], each))))
    few = rows.where(F.col("hash") <= limit[F.col("lang")]).groupBy("lang", "hash").agg(F.any_value("text").alias("text"))
    sample = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("rank") <= each)

    def vectors(batches):
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                # Two short stretches as well, since short texts are to be told apart too.
                pieces = [text, *(text[k : k + 60] for k in (len(text) // 3, len(text) // 2))]
                found = [v.astype(np.float32).tobytes() for v in map(features, pieces) if v is not None]
                yield pd.DataFrame({"lang": lang, "row": found})

    got = sample.select("lang", "text").mapInPandas(vectors, "lang string, row binary").toPandas().sort_values(["lang", "row"])
    return Model(got["lang"].tolist(), np.stack([np.frombuffer(r, np.float32) for r in got["row"]]))


def _hash_limit(texts: int, wanted: int) -> int:
    """A 64-bit hash that at least ``wanted`` of so many texts, and few more than twice as many, don't exceed."""
    among = 2 * wanted + 50
    return 2**63 - 1 if texts <= among else 2**64 * among // texts - 2**63


def identify(text: str | Column, model: Model | None) -> Column:
    """Struct (lang, score). A text that is NULL or has no letter is ``und``, as is any text without a model."""

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) if model else (UNKNOWN, 0.0) for t in texts], columns=["lang", "score"])

    return of(text)


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -100, 100))))


def _fit(rows: np.ndarray, positive: np.ndarray, strength: float = 100.0, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss), by accelerated gradient descent."""
    x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    y = np.where(positive, 1, -1).astype(x.dtype)
    weight = (strength / np.where(positive, max(positive.sum(), 1), max((~positive).sum(), 1))).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    rate = x.dtype.type(1 / (1 + 2 * 2 * 2 * strength))
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * (weight * y * short) @ x)
        w, ahead = new, new + x.dtype.type(step / (step + 3)) * (new - w)
    return w
