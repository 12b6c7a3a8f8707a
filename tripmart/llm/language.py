"""Identify the language of a text by its words, and by letter groups for words never seen.

The model holds, for each language, the log frequency of frequent words and of
letter groups (n-grams) within words.  A known word is scored by its frequency.
An unknown one backs off to its n-grams: from each place the longest known one,
down to single letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST = 4
_PUNCTUATION = str.maketrans(dict.fromkeys("0123456789.,;:!?()[]{}<>\"'«»„“”‘’¿¡-–—/\\|#*$%&=+_@~`^…", " "))


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: a row of values, in the order of languages, for each word and n-gram."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _log_frequencies(counts: DataFrame, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """Smoothed log frequencies of the most frequent units; at most that many reach the driver."""
    if not languages:
        return {}
    wide = counts.groupBy("unit").pivot("lang", languages).agg(F.sum("n")).fillna(0)
    total = sum((F.col(f"`{x}`") for x in languages), F.lit(0))
    rows = wide.orderBy(total.desc(), "unit").limit(most).toPandas()
    if rows.empty:
        return {}
    # Unseen units weigh the same in every language, or those with little text would win by them.
    n = rows[languages].to_numpy(dtype=float)
    totals = np.maximum(n.sum(axis=0), 1)
    logs = np.log(n / totals + 0.5 / totals.max())
    return dict(zip(rows["unit"], logs))


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_rows: int = 400,
    most_words: int = 50_000,
    most_grams: int = 100_000,
) -> LanguageModel:
    """Learn from a sample of at most about sample_rows labelled rows of each language, the same in every run.

    Rows without text or language are left out, and so are languages without words in the sample.  Words and n-grams are counted
    on the cluster; the most frequent ones, at most so many, make up the model.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = known.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    fraction = F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_000)) / 1e6
    sample = rows.join(F.broadcast(sizes), "lang").where(fraction < sample_rows / F.col("size")).select("text", "lang")
    counted = sample.mapInPandas(_count_units, "lang string, kind string, unit string, n long")
    units = counted.groupBy("lang", "kind", "unit").agg(F.sum("n").alias("n")).persist()
    languages = sorted(r.lang for r in units.where("kind = 'word'").select("lang").distinct().collect())
    words = _log_frequencies(units.where("kind = 'word'"), languages, most_words)
    grams = _log_frequencies(units.where("kind = 'gram'"), languages, most_grams)
    units.unpersist()
    return LanguageModel(languages, words, grams)


def _count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the words of each language and the n-grams within them."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words, grams = Counter(), Counter()
            for text in texts:
                words.update(w for w in _split(text) if any(map(str.isalpha, w)))
            for word, n in words.items():
                padded = f" {word} "
                for size in range(1, LONGEST + 1):
                    for at in range(len(padded) - size + 1):
                        grams[padded[at : at + size]] += n
            for kind, counts in (("word", words), ("gram", grams)) if words else ():
                yield pd.DataFrame({"lang": lang, "kind": kind, "unit": counts.keys(), "n": counts.values()})


def _split(text: str) -> list[str]:
    return text.lower().translate(_PUNCTUATION).split()


class _Scorer:
    """Scores texts against the model.  Known words are looked up; an automaton cuts the rest into n-grams."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.table = np.array([*model.words.values(), *model.grams.values()])
        self.words = {w: i for i, w in enumerate(model.words)}
        self.grams = ahocorasick.Automaton()
        for row, gram in enumerate(model.grams, len(self.words)):
            self.grams.add_word(gram, row)
        if model.grams:
            self.grams.make_automaton()

    def judge(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        tokens = _split(text)
        rows = [self.words.get(w) for w in tokens]
        unseen = [w for w, row in zip(tokens, rows) if row is None]
        known = [row for row in rows if row is not None]
        total = self.table[known].sum(axis=0) if known else np.zeros(len(self.languages))
        if unseen and len(self.grams):
            # From each place the longest known n-gram.
            cut = [row for _, row in self.grams.iter_long(f" {'  '.join(unseen)} ")]
            if cut:
                total = total + self.table[cut].mean(axis=0) * len(unseen)
        mean = total / max(1, len(tokens))
        best = int(np.argmax(mean))
        return self.languages[best], float(1 / np.exp((mean - mean[best]) * min(len(tokens), 20)).sum())


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score to each row.

    score is the model's probability of the language, from 0 to 1, for a text
    of the same mix of words but 20 words at most, so that long texts keep
    their doubts.  Texts that are null or have no letters get `und` and 0, and
    so does everything if the model learnt no language.  Ties go to the first
    language by name.  Columns of the two names are replaced.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(fitted.value)
        for batch in texts:
            yield pd.DataFrame([scorer.judge(t) for t in batch], columns=["lang", "score"])

    udf = F.pandas_udf(judge, "lang string, score double")
    kept = docs.drop("lang_pred", "score")
    judged = kept.withColumn("_judged", udf(F.col(text)))
    return judged.select(*kept.columns, F.col("_judged.lang").alias("lang_pred"), F.col("_judged.score").alias("score"))
