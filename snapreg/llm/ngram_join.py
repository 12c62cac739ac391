"""Groups of near-identical documents by the Jaccard similarity of their word n-grams.

A prefix-filtering join.  Every document's n-grams are put in one global
order, rare ones first; two similar documents must share one of their first
few, so only those are joined.  What the join proposes is filtered by length,
by the positions of the shared n-gram, and by how the n-grams spread over
ranges of their hashes (the suffix filter), and what remains is compared
exactly, each pair once.

Only groups are asked for, so pairs inside a group need not all be compared:

* documents with equal n-gram sets are one node from the start;
* round one compares every document with one leader per shared n-gram;
* round two compares only pairs that round one left in different groups, one
  side of which is outside the n-gram's largest group.

A thousand near copies thus cost about a thousand comparisons, and no link
between two groups is missed.  N-gram frequencies come from a count sketch over
all documents, which grows with their text; they decide the order, never the
result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.llm.tokens import slices
from snapreg.llm.worker import forget
from snapreg.operators.components import connected_components
from snapreg.workspace import checkpoint_root

SKETCH_PART = 1 << 14
# A cell of the sketch for about so many bytes of text, within what a task can hold.
BYTES_PER_CELL = 400
SKETCH_CELLS = (1 << 20, 1 << 24)
MARKS = 1 << 22
ROWS_AT_ONCE, CHARS_AT_ONCE = 500, 1_000_000


def ngram_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams.

    Words are split at ASCII white space with A-Z in lower case.  A text of
    fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """
    words, ends = [], [0]
    for text in texts:
        words += (text or b"").lower().split()
        ends.append(len(words))
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for k in range(n):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - n + 1 + k]
    grams ^= grams >> np.uint64(32)
    out = []
    for begin, end in zip(ends, ends[1:], strict=False):
        if end - begin >= n:
            out.append(np.unique(grams[begin:end - n + 1]))
        elif end > begin:
            out.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(words[begin:end]), n)], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _set_id(grams: np.ndarray) -> int | None:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())))) if len(grams) else None


def _each_set(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Key and n-gram set of every row; only a few texts at a time are split into words."""
    forget()
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            keys, texts = (batch.column(i).slice(at, ROWS_AT_ONCE).to_pylist() for i in (0, 1))
            for begin, end in slices(texts, CHARS_AT_ONCE):
                yield from zip(keys[begin:end], ngram_sets(texts[begin:end], n), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches."""
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)


def sketch_cells(docs: DataFrame) -> int:
    """The size of the frequency sketch for these texts, a power of two."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(1 << (size // BYTES_PER_CELL).bit_length(), SKETCH_CELLS[0]), SKETCH_CELLS[1])


def document_sets(docs: DataFrame, n: int, cells: int) -> DataFrame:
    """Per document: doc_id, n_grams, node (its n-gram set's id); also rows with parts of the frequency sketch."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_grams", pa.int64()), ("node", pa.int64()),
                        ("part", pa.int32()), ("counts", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sketch, seen = np.zeros(cells, np.uint32), set()
        for key, grams in _each_set(batches, n):
            node = _set_id(grams)
            yield key, len(grams), node, None, None
            if node not in seen:
                seen.add(node)
                np.add.at(sketch, (grams & np.uint64(cells - 1)).astype(np.intp), np.uint32(1))
        for part, counts in enumerate(sketch.reshape(-1, SKETCH_PART)):
            if counts.any():
                yield None, None, None, part, zlib.compress(counts.astype("<u4").tobytes(), 1)

    return docs.mapInArrow(lambda b: _batches(rows(b), schema),
                           "doc_id long, n_grams long, node long, part int, counts binary")


def ngram_counts(parts: DataFrame, cells: int) -> np.ndarray:
    """The whole frequency sketch."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)
        if sums:
            yield pd.DataFrame({"part": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    total = np.zeros((cells // SKETCH_PART, SKETCH_PART), np.int64)
    for row in parts.repartition("part").mapInPandas(add, "part int, counts binary").collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(total.ravel(), (1 << 32) - 1).astype(np.uint32)


def spread(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each of 2^k equal ranges of hashes, about eight a range; empty if one holds over 255."""
    bits = max(2, (len(grams) // 8).bit_length())
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def most_in_common(a: bytes, b: bytes) -> float:
    """An upper bound for the size of the intersection, from two spreads."""
    if not a or not b:
        return float("inf")
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) != len(y):
        x, y = (x, y) if len(x) < len(y) else (y, x)
        y = y.reshape(len(x), -1).sum(axis=1)
    return float(np.minimum(x, y).sum())


def prefixes(docs: DataFrame, n: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per distinct n-gram set: node, size, spread, and keys, the rarest n-grams that a similar set must touch."""
    schema = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("spread", pa.binary()), ("keys", pa.list_(pa.int64()))])
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        seen = set()
        for _, grams in _each_set(batches, n):
            node = _set_id(grams)
            if node is None or node in seen:
                continue
            seen.add(node)
            rare_first = np.argsort(shared.value[grams & np.uint64(len(counts) - 1)], kind="stable")
            first = len(grams) - -(-percent * len(grams) // 100) + 1
            yield node, len(grams), spread(grams), grams[rare_first[:first]].astype(np.int64)

    sets = docs.mapInArrow(lambda b: _batches(rows(b), schema), "node long, size long, spread binary, keys array<long>")
    return sets.dropDuplicates(["node"])


def similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether an intersection of ``common`` makes 100 * intersection >= percent * union."""
    return common * (100 + percent) >= percent * (size_a + size_b)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two places of one n-gram."""
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.at"), F.col(f"{b}.size") - F.col(f"{b}.at"))
    return similar(rest, F.col(f"{a}.size"), F.col(f"{b}.size"), percent)


class _Comparer:
    """Compares proposed pairs of nodes exactly, reading n-gram sets only for documents that need it."""

    def __init__(self, docs: DataFrame, sets: DataFrame, firsts: DataFrame, n: int, percent: int):
        self.docs, self.sets, self.firsts, self.n, self.percent = docs, sets, firsts, n, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """(src, dst) of the pairs (a, b) that are similar enough."""
        percent = self.percent

        @F.pandas_udf("long")
        def bound(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series([int(min(most_in_common(x, y), 1 << 60)) for x, y in zip(a, b, strict=True)], dtype="int64")

        def side(table: DataFrame, name: str) -> DataFrame:
            return table.select(*[F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in table.columns])

        spreads = self.sets.select("node", "size", "spread")
        kept = pairs.join(side(spreads, "a"), "a").join(side(spreads, "b"), "b")
        kept = kept.where(similar(bound("spread_a", "spread_b"), F.col("size_a"), F.col("size_b"), percent))
        kept = kept.select("a", "b", "size_a", "size_b").checkpoint()
        full = self._full_sets(kept.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        both = kept.join(side(full, "a"), "a").join(side(full, "b"), "b")
        # Whole sets are compared where the join puts them; batches of them for Python would take much memory.
        common = F.size(F.array_intersect("grams_a", "grams_b")).cast("long")
        found = both.where(similar(common, F.col("size_a"), F.col("size_b"), percent))
        return found.select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()

    def _full_sets(self, nodes: DataFrame) -> DataFrame:
        """node, grams of the given nodes, from each node's first document."""
        wanted = nodes.join(self.firsts, "node").select("node", "first_id").checkpoint()
        # Tasks build a bitmap of hashed ids; only its few parts of 32,768 bits come back.
        mark = F.pmod(F.xxhash64("first_id"), F.lit(MARKS)) + 1
        bitmaps = wanted.groupBy(F.bitmap_bucket_number(mark).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
        marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
        for row in bitmaps.collect():
            marks[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
        marked, n = self.docs.sparkSession.sparkContext.broadcast(marks.ravel()), self.n
        schema = pa.schema([("first_id", pa.int64()), ("node", pa.int64()), ("grams", pa.list_(pa.int64()))])

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            bits = np.unpackbits(marked.value, bitorder="little").view(bool)
            wanted_rows = (b.filter(pa.array(bits[b.column(2).to_numpy()])) for b in batches)
            for key, grams in _each_set(wanted_rows, n):
                yield key, _set_id(grams), grams.view(np.int64)

        marked_docs = self.docs.withColumn("mark", F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).cast("int"))
        sets = marked_docs.mapInArrow(lambda b: _batches(rows(b), schema, 500), "first_id long, node long, grams array<long>")
        return wanted.join(sets, ["first_id", "node"]).select("node", "grams").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct n-grams), component_id (smallest id reachable by links).

    Two documents link when 100 * intersection >= percent * union of their
    n-gram sets.  Null and empty texts link with nothing.  Rows that repeat an
    id are grouped like different documents; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    cells = sketch_cells(docs)
    found = document_sets(docs, n, cells).checkpoint()
    documents = found.where("part is null").select("doc_id", "n_grams", "node")
    firsts = documents.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    sets = prefixes(docs, n, percent, ngram_counts(found.where("part is not null").select("part", "counts"), cells)).checkpoint()
    compare = _Comparer(docs, sets, firsts, n, percent)

    places = sets.select("node", "size", F.posexplode("keys").alias("at", "key"))
    shared = places.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key")
    places = places.join(shared, "key").checkpoint()

    leader = F.min(F.struct("at", "size", "node")).alias("leader")
    led = places.alias("x").join(places.groupBy("key").agg(leader).select("key", "leader.*").alias("y"), "key")
    pairs = led.where("x.node != y.node").where(_may_link("x", "y", percent))
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = compare.links(pairs)
    groups = connected_components(links)

    placed = places.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node"))
    placed = placed.select("key", "node", "size", "at", "part")
    largest = placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("times")).groupBy("key").agg(
        F.max_by("part", F.struct("times", "part")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    placed = placed.join(largest.where("parts > 1").select("key", "largest"), "key").checkpoint()
    across = placed.where("part != largest").alias("x").join(placed.alias("y"), "key")
    across = across.where("x.part != y.part and (y.part = y.largest or x.node < y.node)").where(_may_link("x", "y", percent))
    across = across.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    across = across.join(pairs, ["a", "b"], "left_anti")
    groups = connected_components(links.unionByName(compare.links(across)))

    named = firsts.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node"))
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "part").select("node", "component_id")
    return documents.join(named, "node", "left").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), n=4, percent=85)
