"""Spelling variants: words one letter apart, led to the spelling that the corpus prefers.

Words become vectors of letter counts.  One inserted or deleted letter changes a
vector by 1 in squared distance, one replaced letter by 2, so a matrix product
of two blocks of vectors finds all candidates, which are then compared letter by
letter.  A block holds words with equal numbers of letters in each of a few letter
groups, and so of equal length.  One edit moves at most one letter from a group
to another, so a block meets only its neighbours: words of its own length or one
letter longer.  Large blocks are cut into chunks that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreg.workspace import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]"
# Groups of about equal use in Latin-script languages; all other letters form one more.
LETTER_GROUPS = ("e", "ns", "at", "io", "hlr")
CHARS_PER_CHUNK = 16_000
CODES = np.full(256, -1, np.int64)
CODES[[*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]] = np.arange(90)


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """All runs of at least ``shortest`` letters in a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(runs, lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, upper, upper.lower())).otherwise(w))


def count_words(words: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """word, n of every word of at least ``shortest`` letters that occurs ``fewest`` times, from one row per occurrence."""
    long_enough = words.where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def _blocks(words: DataFrame) -> DataFrame:
    """Add ``block``: how many letters of each group a word has."""
    size = F.length("word")
    counts = [size - F.length(F.translate("word", g, "")) for g in LETTER_GROUPS]
    rest = size
    for c in counts:
        rest = rest - c
    return words.withColumn("block", F.array(*counts, rest))


def _neighbours(block: Column) -> Column:
    """The block itself, those with one letter more, and half of those with one letter in another group.

    The other half have this block among theirs, so every two blocks meet once.
    """
    groups = range(len(LETTER_GROUPS) + 1)

    def moved(up: int, down: int | None) -> Column:
        return F.array(*[block[g] + int(g == up) - int(g == down) for g in groups])

    return F.array(block, *[moved(up, None) for up in groups], *[moved(up, down) for up in groups for down in range(up)])


def _letters(text: str, length: int) -> np.ndarray:
    return np.frombuffer(text.encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """One row of letter counts per word; 32-bit floats are exact for products below 2^24."""
    rows, length = words.shape
    cells = CODES[words] + np.arange(rows)[:, None] * 90
    kind = np.float32 if length < 4_000 else np.float64
    return np.bincount(cells.ravel(), minlength=rows * 90).reshape(rows, 90).astype(kind)


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) with word a[i] one edit from b[j]; the words of ``b`` are as long as those of ``a`` or one letter longer."""
    x, y = letter_counts(a), letter_counts(b)
    squares = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(squares == (2 if a.shape[1] == b.shape[1] else 1))
    keep = np.zeros(len(i), bool)
    step = max(1, 4_000_000 // b.shape[1])
    for k in range(0, len(i), step):
        u, v = a[i[k:k + step]], b[j[k:k + step]]
        if u.shape[1] == v.shape[1]:
            keep[k:k + step] = (u != v).sum(axis=1) == 1
        else:
            before = np.logical_and.accumulate(u == v[:, :-1], axis=1).sum(axis=1)
            after = np.logical_and.accumulate((u == v[:, 1:])[:, ::-1], axis=1).sum(axis=1)
            keep[k:k + step] = before + after >= u.shape[1]
    return i[keep], j[keep]


def _best(of: np.ndarray, near: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, number of near words, the most frequent of them); words are in order, so ties go to the first."""
    order = np.lexsort((near, -n[near], of))
    words, first, times = np.unique(of[order], return_index=True, return_counts=True)
    return words, times, near[order][first]


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, best (struct of -n and the near word) of every word (word, n) with near words."""
    blocks = _blocks(words)
    sizes = blocks.groupBy("block").agg(
        F.ceil(F.count(F.lit(1)) * F.first(F.length("word")) / CHARS_PER_CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    rows = F.sort_array(F.collect_list(F.struct("word", "n")))
    chunks = (blocks.join(sizes, "block").groupBy("block", chunk.alias("chunk")).agg(rows.alias("rows"))
              .select("block", "chunk", F.length(F.col("rows")[0]["word"]).alias("length"),
                      F.concat_ws("", "rows.word").alias("words"), F.col("rows.n").alias("n")).checkpoint())
    other = chunks.select(F.col("block").alias("to"), F.col("chunk").alias("to_chunk"),
                          *[F.col(c).alias(f"to_{c}") for c in ("length", "words", "n")])
    pairs = chunks.withColumn("to", F.explode(_neighbours(F.col("block")))).join(
        sizes.withColumnRenamed("block", "to"), "to")
    pairs = pairs.withColumn("to_chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    pairs = pairs.where("block != to or chunk <= to_chunk").join(other, ["to", "to_chunk"]).select(
        "length", "words", "n", "to_length", "to_words", "to_n", (F.expr("block = to and chunk = to_chunk")).alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["word", "n_near", "near_n", "near"]
        for batch in batches:
            out = []
            for row in zip(*[c.to_pylist() if i in (0, 1, 3, 4, 6) else c for i, c in enumerate(batch.columns)], strict=True):
                length, text, n, to_length, to_text, to_n, same = row
                a, b = _letters(text, length), _letters(to_text, to_length)
                i, j = near_pairs(a, b)
                if not len(i):
                    continue
                counts = np.concatenate([n.values.to_numpy(), to_n.values.to_numpy()])
                j = j if same else j + len(a)
                sides = (i, j) if same else (np.concatenate([i, j]), np.concatenate([j, i]))
                words, times, best = _best(*sides, counts)
                both = [text[k:k + length] for k in range(0, len(text), length)]
                both += [] if same else [to_text[k:k + to_length] for k in range(0, len(to_text), to_length)]
                out.append(([both[k] for k in words], times, -counts[best], [both[k] for k in best]))
            if out:
                words, times, best_n, best = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for part in words for w in part]), pa.array(np.concatenate(times)),
                     pa.array(np.concatenate(best_n)), pa.array([w for part in best for w in part])], names)

    found = pairs.mapInArrow(compare, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("near_n", "near")).alias("best"))


def spelling_forms(words: DataFrame, times_more: int = 10) -> DataFrame:
    """word, form, root, n, n_near, form_n of every distinct word (word, n).

    Two words are near if one inserted, deleted or replaced letter makes one the
    other.  A word's form is its most frequent near word (of several the first in
    code-point order), if that occurs at least ``times_more`` times as often; else
    null.  Its root is reached by following forms to the last.  Words are of the
    letters of LETTERS without A-Z, each word once; null and empty ones are left
    out, an empty table gives no rows, and other columns are ignored.
    """
    checkpoint_root(words.sparkSession)
    words = words.select(F.col("word").cast("string"), F.col("n").cast("long")).where("word != ''").checkpoint()
    better = -F.col("best.near_n") >= times_more * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.near")).alias("form"),
        F.when(better, -F.col("best.near_n")).alias("form_n")).checkpoint()
    # Every step of a chain multiplies the count, so chains are short; each round doubles how far a root reaches.
    most = found.agg(F.max("n")).first()[0] or 1
    longest = len(np.base_repr(most, max(2, min(36, times_more))))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(longest.bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
