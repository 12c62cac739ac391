"""Ranked lexical search with the Best Position Algorithm.

Every document becomes a short row: the search terms it holds and how often.
A task reads its rows in blocks.  In a block each term has a list of documents,
highest impact first, and each document's own row gives direct access to its
places in those lists.  A search reads its terms' lists side by side and looks
up every new document at once, which also marks that document's places in the
other lists as seen.  A list's best position is the end of its unbroken run of
seen places, often far beyond the last place read.  No unseen document can score
more than the impacts just behind the best positions together; when that sum is
strictly below the k-th best score, the block is done.  Best documents carry over
from block to block, so later blocks stop sooner.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreg.llm.tokens import slices
from snapreg.workspace import checkpoint_root

# Terms are runs of ASCII letters, digits and anything beyond ASCII, whose bytes are all above 0x7F.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
QUERY_CHARS = 20_000_000  # searches are held in memory in portions of about this size
POSTINGS_PER_BLOCK = 2_000_000
FIRST_DEPTH = 64


def terms(text: bytes | None) -> list[bytes]:
    """A text's terms in order, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def term_rows(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms), terms, times: which terms of the vocabulary a document holds, by number, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for begin, end in slices(texts):
                words: list[bytes] = []
                ends = [0]
                for text in texts[begin:end]:
                    words += terms(text)
                    ends.append(len(words))
                lengths = np.diff(ends)
                numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                cells = np.repeat(np.arange(end - begin), lengths) * len(known) + numbers
                cells, times = np.unique(cells[numbers >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(end - begin + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(lengths),
                     pa.ListArray.from_arrays(offsets, pa.array(cells % max(1, len(known)), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], schema=schema)

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """Impact lists of some documents, with direct access by document."""

    def __init__(self, docs: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.docs, self.ends, self.terms, self.impacts = docs, ends, terms, impacts
        self.owners = np.repeat(np.arange(len(docs)), np.diff(ends))
        self.order = np.lexsort((-impacts, terms))
        self.place = np.empty(len(terms), np.int64)
        self.place[self.order] = np.arange(len(terms))
        self.starts = np.searchsorted(terms[self.order], np.arange(vocabulary + 1))

    def search(self, wanted: np.ndarray, times: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The k best of ``best`` and this block's documents as (-score, doc_id), for terms that the search repeats ``times``."""
        held = self.starts[wanted + 1] > self.starts[wanted]
        wanted, times = wanted[held], times[held]
        if not len(wanted):
            return best
        weight = np.zeros(len(self.starts), np.int64)
        weight[wanted] = times
        begins, stops = self.starts[wanted], self.starts[wanted + 1]
        positions = begins.copy()
        seen = np.zeros(len(self.order) + 1, bool)
        looked_up = np.zeros(len(self.docs), bool)
        depth, step = 0, FIRST_DEPTH
        while True:
            read = [self.order[b + depth:min(b + depth + step, e)] for b, e in zip(begins, stops, strict=True)]
            depth, step = depth + step, step * 2
            new = np.unique(self.owners[np.concatenate(read)])
            new = new[~looked_up[new]]
            looked_up[new] = True
            if len(new):
                sizes = self.ends[new + 1] - self.ends[new]
                firsts = np.cumsum(sizes) - sizes
                rows = np.repeat(self.ends[new] - firsts, sizes) + np.arange(sizes.sum())
                factors = weight[self.terms[rows]]
                scores = np.add.reduceat(factors * self.impacts[rows], firsts)
                seen[self.place[rows[factors > 0]]] = True
                if len(best) == k:  # ties with the k-th may still win by their smaller id
                    enough = scores >= -best[-1][0]
                    new, scores = new[enough], scores[enough]
                top = np.lexsort((self.docs[new], -scores))[:k]
                found = zip((-scores[top]).tolist(), self.docs[new[top]].tolist(), strict=True)
                best = sorted([*best, *(f for f in found if f[0] < 0)])[:k]
            threshold = 0
            for i, (p, e) in enumerate(zip(positions, stops, strict=True)):
                gap = np.argmin(seen[p:e + 1]) if p < e else 0
                positions[i] = p = e if seen[p:e].all() else p + gap
                threshold += int(times[i] * self.impacts[self.order[p]]) if p < e else 0
            if threshold == 0 or len(best) == k and threshold < -best[-1][0]:
                return best


def _portion(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, q in queries for t in q}))}
    rows = term_rows(docs, vocabulary).checkpoint()
    documents, total = rows.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary) + 1, np.int64)
    for term, holding in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    searches = []
    for number, query in queries:
        counted = sorted(Counter(vocabulary[t] for t in query).items())
        if counted:
            searches.append((number, *np.array(counted, np.int64).T))
    shared = docs.sparkSession.sparkContext.broadcast((weights, searches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, searches = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in searches]

        def read(part: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(part).combine_chunks()
            docs, n, held, times = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns]
            n = n.to_numpy()
            sizes = np.diff(held.offsets.to_numpy())
            ends = np.concatenate([[0], np.cumsum(sizes)])
            terms, times = held.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy()
            length = 100 - 75 + (75 * n * documents) // total
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
            block = Block(docs.to_numpy(), ends, terms, impacts, len(weights) - 1)
            for i, (_, wanted, repeats) in enumerate(searches):
                best[i] = block.search(wanted, repeats, k, best[i])

        part, size = [], 0
        for batch in batches:
            part.append(batch)
            size += len(batch.column(2).flatten())
            if size >= POSTINGS_PER_BLOCK:
                read(part)
                part, size = [], 0
        if size:
            read(part)
        out = [(number, doc, -score) for (number, _, _), found in zip(searches, best, strict=True) for score, doc in found]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["search", "doc_id", "score"])

    held = rows.where("size(terms) > 0 and doc_id is not null")
    return held.mapInArrow(run, "search long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the k best documents for every query, ties by ascending doc_id.

    A document's score adds up a whole-number impact for each of the query's
    terms, repeats included; only scores above 0 count.  Null and empty texts
    have no terms, so they neither find nor are found.  Query rows that repeat
    an id are one query of all their terms.  Rows that repeat a document id
    count as different documents; documents without an id can't be found.  An
    empty table on either side gives no rows, and other columns are ignored.

    Queries are read in portions of about QUERY_CHARS characters, each searched
    in one pass over the documents.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    queries = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_col).cast("string").alias("text"))
    item_type = queries.schema["item_id"].dataType
    queries = queries.where("text != ''").withColumn("search", F.xxhash64("item_id"))
    portions = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    out = spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")
    for portion in range(portions):
        held: dict[int, list[bytes]] = {}
        names = {}
        for item_id, text, number in queries.where(F.pmod("search", F.lit(portions)) == portion).toLocalIterator():
            held.setdefault(number, []).extend(terms(text.encode()))
            names[number] = item_id
        found = _portion(docs, list(held.items()), k)
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")))
        ids = spark.createDataFrame(list(names.items()), f"search long, item_id {item_type.simpleString()}")
        out = out.unionByName(ranked.where(F.col("rank") <= k).join(F.broadcast(ids), "search").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
