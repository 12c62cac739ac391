"""Token ids as flat binary files with 64-bit document offsets.

One range of document ids is one set of three files, written by one task:

* ``NAME.ids``: the ids of all its documents in a row, unsigned little-endian
  integers of 16 bits, or 32 where the vocabulary needs them;
* ``NAME.ends``: where each document's ids end in that file, 64-bit integers;
* ``NAME.docs``: the document ids, 64-bit integers, ascending.

The manifest has a row per set: its name, counts, and the number of ids in
all earlier sets (a prefix sum over the sets), so a document's place in the
whole corpus is base plus offset.  Readers map the files into memory.

A task that is run again writes files under a new name; only names in the
manifest count, so a lost executor or a repeated task never mixes files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.llm.tokens import WORD_TOKENIZER, slices, tokenizer_file, worker_encoder
from snapreg.workspace import work_dir

MANIFEST = "name string, width long, first_doc long, documents long, tokens long"
ROWS_PER_BATCH = 10_000


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: bytes, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, write the files; returns the manifest in document order.

    ``folder`` must be reachable by all executors.  Null texts count as empty;
    rows without an id are sorted first and stored with id -1.  An empty table
    gives an empty manifest and no files.  Other columns are ignored.
    """
    from tokenizers import Tokenizer
    vocabulary = Tokenizer.from_buffer(tokenizer_json).get_vocab_size()
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, tokens, documents, first = uuid.uuid4().hex, 0, 0, None
        out = {}
        for batch in batches:
            keys = np.array(batch.column(0).fill_null(-1), np.int64)
            texts = batch.column(1).to_pylist()
            if len(keys) and first is None:
                first = int(keys[0])
                out = {kind: store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "ends", "docs")}
            for begin, end in slices(texts):
                ids, ends = encoder.encode(texts[begin:end])
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                out["ids"].write(ids.astype(f"<u{width}").tobytes())
                out["ends"].write((ends + tokens).astype("<i8").tobytes())
                tokens += len(ids)
            if len(keys):
                out["docs"].write(keys.astype("<i8").tobytes())
            documents += len(keys)
        for stream in out.values():
            stream.close()
        if documents:
            yield pa.RecordBatch.from_pylist([{"name": name, "width": width, "first_doc": first,
                                               "documents": documents, "tokens": tokens}])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # The checkpoint fixes which files count before anything reads them.
    return (source.repartitionByRange("id").sortWithinPartitions("id")
            .mapInArrow(write, MANIFEST).checkpoint())


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """
    sets = manifest.orderBy("first_doc", "name").toPandas()  # one row per written file
    sets["base"] = sets["tokens"].cumsum() - sets["tokens"]
    parts = spark.createDataFrame(sets[["name", "width", "base"]], "name string, width long, base long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder)

        def mapped(name: str, kind: str):
            if isinstance(store, arrow_fs.LocalFileSystem):
                return np.memmap(f"{root}/{name}", kind, "r")
            with store.open_input_file(f"{root}/{name}") as f:
                return np.frombuffer(f.read(), kind)

        for batch in batches:
            for part in batch.to_pylist():
                name, base = part["name"], part["base"]
                ids = mapped(f"{name}.ids", f"<u{part['width']}")
                ends, keys = mapped(f"{name}.ends", "<i8"), mapped(f"{name}.docs", "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                for k in range(0, len(keys), ROWS_PER_BATCH):
                    b, e = starts[k:k + ROWS_PER_BATCH], ends[k:k + ROWS_PER_BATCH]
                    sums = [zlib.crc32(ids[x:y].astype("<u4")) for x, y in zip(b, e, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[k:k + ROWS_PER_BATCH]), pa.array(b + base), pa.array(e - b),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (parts.repartition(max(1, len(sets))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_token_spans(spark: SparkSession, root: str) -> DataFrame:
    """Store the documents' token ids in binary files and report every document's place in them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_dir(spark, "token_files", fresh=True)
    manifest = write_token_files(docs, folder, tokenizer_file(WORD_TOKENIZER), end_id=2)
    return read_token_files(spark, manifest, folder)
