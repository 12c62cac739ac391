"""Language identification by words first, shorter and shorter character n-grams for unseen words.

A model holds, per language, log frequencies of its commonest words and of
character n-grams of those words.  A word that any language knows is scored by
its word frequencies; any other word by the longest n-grams that the model
knows.  Languages are compared by the sum over all words of a text.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.llm.worker import keep_one

# Training reads about this many documents of each language, chosen by a hash; all of a language with fewer.
MOST_TRAINING_DOCUMENTS = 10_000
# The model's size: its languages, and how many words and n-grams of each length it holds for each of them.
MOST_LANGUAGES = 500
WORDS_PER_LANGUAGE = 20_000
GRAMS_PER_LANGUAGE = 4_000
LONGEST_GRAM = 4
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Words, and n-grams with their length in front, to rows of log frequencies, one column for each language."""

    languages: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    grams: dict[str, int]
    gram_logs: np.ndarray


def _table(rows: list[tuple[str, str, float]], languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    places: dict[str, int] = {}
    for _, feature, _ in rows:
        places.setdefault(feature, len(places))
    counts = np.zeros((len(places), len(languages)))
    for lang, feature, times in rows:
        counts[places[feature], languages.index(lang)] += times
    return places, np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts)))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          most_documents: int = MOST_TRAINING_DOCUMENTS, most_languages: int = MOST_LANGUAGES,
          most_words: int | None = WORDS_PER_LANGUAGE, most_grams: int | None = GRAMS_PER_LANGUAGE) -> LanguageModel:
    """Learn from up to about ``most_documents`` rows of each language; no rows with both text and language give a model that knows none.

    A column with more than ``most_languages`` values teaches those with the
    most rows.  ``most_words`` and ``most_grams`` bound the model; None keeps
    every word and n-gram of the training rows.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "lang").limit(most_languages)
    sample = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / F.lit(1 << 20) * F.col("size") < most_documents)
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("times")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("times"), "word")
    if most_words is not None:
        words = words.withColumn("at", F.row_number().over(by_count)).where(F.col("at") <= most_words)
    known = [(r.lang, r.word, float(r.times)) for r in words.toPandas().itertuples()]  # bounded by the limits above
    languages = sorted({lang for lang, _, _ in known})
    counted: dict[tuple[str, int], dict[str, float]] = {}
    for lang, word, times in known:
        for n, gram in _grams(word):
            level = counted.setdefault((lang, n), {})
            level[gram] = level.get(gram, 0) + times
    grams: dict[str, int] = {}
    gram_logs = [np.zeros((0, len(languages)))]
    for n in range(1, LONGEST_GRAM + 1):
        level = [(lang, gram, times) for lang in languages
                 for gram, times in sorted(counted.get((lang, n), {}).items(), key=lambda x: (-x[1], x[0]))
                 [:most_grams]]
        places, logs = _table(level, languages)
        first = len(grams)
        grams |= {gram: first + at for gram, at in places.items()}
        gram_logs.append(logs)
    return LanguageModel(languages, *_table(known, languages), grams, np.concatenate(gram_logs))


def _grams(word: str) -> Iterator[tuple[int, str]]:
    marked = f"^{word}$"
    for n in range(LONGEST_GRAM, 0, -1):
        for i in range(len(marked) - n + 1):
            yield n, f"{n}{marked[i:i + n]}"


class Scorer(dict):
    """Maps a white-space-separated word to its number in ``scores`` and ``words``; forgets all when full.

    New words are only numbered at first; ``_learn`` then scores them together.
    """

    def __init__(self, model: LanguageModel, most_words: int = 400_000):
        super().__init__()
        self.model, self.most_words = model, most_words
        # Rows of words, rows of n-grams, and one that favours no language.
        self.logs = np.concatenate([model.word_logs, model.gram_logs, np.zeros((1, len(model.languages)))])
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.scores, self.words = array("f"), array("i")  # a row of scores and a count for each word

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        self.new.append(text)
        return number

    def _evidence(self, word: str) -> list[int]:
        """Rows of ``logs`` for one lower-case word: its own, else those of the longest n-grams known."""
        place = self.model.words.get(word)
        if place is not None:
            return [place]
        marked, grams, first = f"^{word}$", self.model.grams, len(self.model.word_logs)
        for n in range(LONGEST_GRAM, 0, -1):
            known = [first + g for i in range(len(marked) - n + 1)
                     if (g := grams.get(f"{n}{marked[i:i + n]}")) is not None]
            if known:
                return known
        return [len(self.logs) - 1]

    def _learn(self, at_once: int = 20_000) -> None:
        """Log share of every language for the new words, summed over the runs of letters in each."""
        new, self.new = self.new, []
        for k in range(0, len(new), at_once):
            rows: list[int] = []
            starts: list[int] = []
            counts = []
            for text in new[k:k + at_once]:
                text = text.lower()
                words = [text] if text.isalpha() else "".join(c if c.isalpha() else " " for c in text).split()
                for word in words:
                    starts.append(len(rows))
                    rows += self._evidence(word)
                counts.append(len(words))
            totals = np.zeros((len(counts), len(self.model.languages)), np.float32)
            if starts:
                shares = np.add.reduceat(self.logs[rows], starts, axis=0)
                shares -= shares.max(axis=1, keepdims=True)
                shares -= np.log(np.exp(shares).sum(axis=1, keepdims=True))
                some = np.array(counts) > 0
                totals[some] = np.add.reduceat(shares, (np.cumsum(counts) - counts)[some], axis=0)
            self.scores.frombytes(totals.tobytes())
            self.words.extend(counts)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, sure = [], np.zeros(len(texts))
        if not self.model.languages:
            return [UNKNOWN] * len(texts), sure
        if len(self) > self.most_words:
            self._forget()
        at = [np.fromiter(map(self.__getitem__, (t or "").split()), np.int64) for t in texts]
        self._learn()
        scores = np.frombuffer(self.scores, np.float32).reshape(-1, len(self.model.languages))
        words = np.frombuffer(self.words, np.int32)
        for i, places in enumerate(at):
            count = words[places].sum() if len(places) else 0
            if not count:
                names.append(UNKNOWN)
                continue
            total = scores[places].sum(axis=0, dtype=np.float64)
            best = int(np.argmax(total))  # of equals, the first in alphabetical order
            names.append(self.model.languages[best])
            share = np.exp(total / count - (total / count).max())
            sure[i] = share[best] / share.sum()
        return names, sure


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             pred_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language and its score from 0 to 1 to every row; other columns stay as they are.

    ``und`` with score 0 stands for a null text, one without a letter, or a
    model that knows no language.  The score is the language's share of the
    likelihood per word: sure texts come near 1, mixed ones near 1 / languages.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (pred_col, score_col)]
    key = uuid.uuid4().hex

    @F.arrow_udf("pred string, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = keep_one(key, lambda: Scorer(model))
        for texts in batches:
            names, sure = [], [np.zeros(0)]
            for k in range(0, len(texts), 500):
                name, s = scorer.predict(texts.slice(k, 500).to_pylist())
                names += name
                sure.append(s)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(sure), pa.float64())],
                                             ["pred", "score"])

    # Only texts go to Python.  Non-deterministic, so that a filter on the result doesn't score every text again.
    scored = docs.select(*kept, score.asNondeterministic()(F.col(f"`{text_col}`").cast("string")).alias(key))
    return scored.select(*kept, F.col(f"`{key}`.pred").alias(pred_col), F.col(f"`{key}`.score").alias(score_col))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
