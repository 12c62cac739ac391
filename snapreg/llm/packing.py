"""Packing documents into training sequences of a fixed length by length patterns.

Only the histogram of lengths decides how documents combine, so the plan is
made from at most ``capacity`` counts, whatever the number of documents:

1. enumerate the patterns of few documents (length classes) that fill a sequence;
2. fit how often each pattern repeats to the histogram by non-negative least squares;
3. round down, and draw exact lengths for every pattern from the histogram,
   keeping those that fill a sequence exactly;
4. pack what is left, longest first, into the tightest gap or a new sequence.

Documents then take the plan's places by their rank among equal lengths.  The
ranks come from salted groups and a prefix sum over them, so one length that
holds a third of all documents is still numbered by many tasks.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.llm.tokens import WORD_TOKENIZER, few_texts, tokenizer_file, worker_encoder
from snapreg.llm.worker import forget
from snapreg.workspace import checkpoint_root

CAPACITY = 4096
END_ID = 1
CLASSES = 128
MOST_IN_PATTERN = 4
# A worker remembers the ids of this many words, in about 60 MB.
REMEMBERED_WORDS = 350_000


def length_patterns(classes: int = CLASSES, most: int = MOST_IN_PATTERN) -> list[tuple[int, ...]]:
    """All multisets of at most ``most`` length classes that add up to a full sequence, longest part first."""
    def parts(total: int, largest: int, left: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
        elif left:
            for first in range(min(total, largest), math.ceil(total / left) - 1, -1):
                for rest in parts(total - first, first, left - 1):
                    yield first, *rest
    return list(parts(classes, classes, most))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (fit > 0).all():
                break
            low = fit <= 0
            old = x[chosen]
            step = (old[low] / np.maximum(old[low] - fit[low], 1e-300)).min()
            moved = old + step * (fit - old)
            moved[low & (moved <= 1e-12)] = 0
            x[chosen] = moved
            gone = chosen[moved <= 0]
            active[gone] = False
            x[gone] = 0
            if not len(gone):
                break
        x[:] = 0
        x[chosen] = np.maximum(fit, 0) if (fit > 0).all() else 0
    return x


def _exact_lengths(pattern: tuple[int, ...], of_class: list[np.ndarray], stock: np.ndarray,
                   capacity: int) -> dict[int, int]:
    """Lengths in stock, with their copies, that follow a pattern and fill a sequence to the last token; else none.

    The last part takes just what is left, which may lie in a neighbouring class.
    """
    runs: dict[int, int] = {}
    gap = capacity
    for i, k in enumerate(pattern):
        lengths = of_class[k - 1] if i + 1 < len(pattern) else np.array([gap])
        there = next((int(n) for n in lengths[::-1] if stock[n] > runs.get(int(n), 0)), None)
        if there is None:
            return {}
        runs[there] = runs.get(there, 0) + 1
        gap -= there
    return runs


def packing_plan(counts: np.ndarray, classes: int = CLASSES, most: int = MOST_IN_PATTERN) -> np.ndarray:
    """Places for every document, given ``counts[n]`` documents of n tokens (n from 1 to the capacity).

    One row per run of equal places, sorted by length and rank: (length, first
    rank, documents side by side in one sequence, first sequence, offset).
    """
    capacity = len(counts) - 1
    stock = counts.astype(np.int64).copy()
    step = capacity / classes
    of_class = [np.arange(math.floor((k - 1) * step) + 1, math.floor(k * step) + 1) for k in range(1, classes + 1)]
    patterns = length_patterns(classes, most)
    shares = np.zeros((classes, len(patterns)))
    for j, pattern in enumerate(patterns):
        for k in pattern:
            shares[k - 1, j] += 1
    repeats = non_negative_least_squares(shares, np.array([stock[x].sum() for x in of_class], float))
    groups: list[tuple[int, int, tuple[tuple[int, int], ...]]] = []  # (free, sequences, runs of (length, copies))
    for j in np.flatnonzero(repeats >= 1):
        left = int(repeats[j])
        while left > 0 and (runs := _exact_lengths(patterns[j], of_class, stock, capacity)):
            times = min([left, *(int(stock[n]) // m for n, m in runs.items())])
            for n, m in runs.items():
                stock[n] -= times * m
            groups.append((0, times, tuple(runs.items())))
            left -= times
    groups.sort()
    done = []
    for n in range(capacity, 0, -1):
        left = int(stock[n])
        while left:
            at = bisect_left(groups, (n,))
            free, times, runs = groups.pop(at) if at < len(groups) else (capacity, left, ())
            each = free // n
            full = min(times, left // each)
            rest = left - full * each if full < times else 0
            if full:
                insort(groups, (free - each * n, full, (*runs, (n, each))))
            if rest:
                insort(groups, (free - rest * n, 1, (*runs, (n, rest))))
            if runs and (unused := times - full - bool(rest)):
                insort(groups, (free, unused, runs))
            left -= full * each + rest
        # Gaps shorter than one token take nothing more.
        while groups and groups[0][0] == 0:
            done.append(groups.pop(0))
    places, ranks, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for _, times, runs in done + groups:
        offset = 0
        for n, copies in runs:
            places.append((n, ranks[n], copies, sequence, offset))
            ranks[n] += copies * times
            offset += n * copies
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of 1 to ``capacity`` tokens; the rows must be stored, not recomputed.

    Repeated rows are packed as often as they occur.  An empty table stays
    empty.  Columns named sequence_id or offset are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    lengths = pieces.groupBy(F.col(length_col).alias("n")).agg(F.count(F.lit(1)).alias("times")).collect()
    counts = np.zeros(capacity + 1, np.int64)  # one count for each length
    for row in lengths:
        if row["n"] is None or not 1 <= row["n"] <= capacity:
            raise ValueError(f"{length_col} must be from 1 to {capacity}, not {row['n']}")
        counts[row["n"]] = row["times"]
    plan = packing_plan(counts)
    salts = math.isqrt(int(counts.max())) + 1
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                         F.col(length_col).cast("long").alias("n"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)))
    sizes = rows.groupBy("n", "salt").agg(F.count(F.lit(1)).alias("times"))
    before = Window.partitionBy("n").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("n", "salt", F.coalesce(F.sum("times").over(before), F.lit(0)).alias("base"))
    ranked = rows.withColumn("at", F.row_number().over(Window.partitionBy("n", "salt").orderBy(F.xxhash64("row"))))
    ranked = ranked.join(sizes, ["n", "salt"]).select("row", "n", (F.col("base") + F.col("at") - 1).alias("rank"))
    plan_keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        forget()
        n, rank = n.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = plan[np.searchsorted(plan_keys, (n << 48) + rank, side="right") - 1]
        nth, at = np.divmod(rank - run[:, 1], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + nth, "offset": run[:, 4] + at * n})

    placed = ranked.select("row", place("n", "rank").alias("place"))
    return placed.select("row.*", "place.sequence_id", "place.offset")


def token_pieces(docs: DataFrame, tokenizer_json: bytes, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut into pieces of ``capacity`` tokens only where longer.

    One row per piece: doc_id, piece, start, length, ids_crc32.  A null text
    counts as empty and gives one piece of one token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json, REMEMBERED_WORDS)
        for batch in batches:
            out = []
            for keys, texts in few_texts(batch):
                ids, ends = encoder.encode(texts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                start = 0
                for key, stop in zip(keys, ends.tolist(), strict=True):
                    for piece, at in enumerate(range(start, stop, capacity)):
                        part = ids[at:min(at + capacity, stop)]
                        out.append((key, piece, at - start, len(part), zlib.crc32(part)))
                    start = stop
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 4096 tokens."""
    checkpoint_root(docs.sparkSession)
    # Stored once: texts are tokenized a single time, and a repeated task sees the same rows.
    pieces = token_pieces(docs, tokenizer_file(WORD_TOKENIZER)).checkpoint()
    return pack(pieces)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with the training sequence and offset that they take."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
