"""SentencePiece encoding that knows which bytes of the source each piece covers.

The text is normalised here, as the model file describes: at every place the
longest key of the compiled character map is replaced by its value, white
space becomes U+2581, and each byte written remembers where in the source it
came from.  The ``sentencepiece`` library then only segments the normalised
text, and every piece is projected back to a span of source bytes.

The compiled character map is a double-array trie of 32-bit units followed by
zero-terminated replacement strings.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.llm.tokens import slices, tokenizer_file
from snapreg.llm.worker import keep_one

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁".encode()


class CharacterMap:
    """Longest-prefix lookup in a compiled character map; an empty map changes nothing."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = struct.unpack(f"<{size // 4}I", compiled[4:4 + size])
        self.strings = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """(replacement, source bytes) of the longest key that starts at ``at``."""
        units, found, node = self.units, None, 0
        unit = units[0]
        node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(units):
                break
            unit = units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
            if unit >> 8 & 1:
                found = units[node] & 0x7FFFFFFF, i + 1 - at
        if found is None:
            return None
        begin, length = found
        return self.strings[begin:self.strings.index(0, begin)], length


class PieceEncoder:
    """Ids, source spans and decoded texts for one model file."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = type(proto.normalizer_spec)()
        self.spec.CopyFrom(proto.normalizer_spec)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = proto.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        byte = {i for i in range(len(proto.pieces)) if self.whole.is_byte(i)}
        self.lengths = np.array([1 if i in byte else len(p.piece.encode()) for i, p in enumerate(proto.pieces)])
        self.unknown = self.whole.unk_id()

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte that it came from."""
        data = text.encode()
        if self.map is None and not self.spec.remove_extra_whitespaces and self.spec.escape_whitespaces:
            return self._spaces_only(text, data)
        parts: list[tuple[bytes, int, int]] = []  # (written, from source byte, to source byte)
        at = 0
        while at < len(data):
            step = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
            new, used = (self.map and self.map.longest(data, at)) or (data[at:at + step], step)
            parts.append((new, at, at + used))
            at += used
        if self.spec.remove_extra_whitespaces:
            parts = self._single_spaces(parts)
        out, origin, end = [], [], parts[-1][2] if parts else len(data)
        space = SPACE if self.spec.escape_whitespaces else b" "
        if parts and self.spec.add_dummy_prefix and not self.suffix:
            out.append(space)
            origin += [parts[0][1]] * len(space)
        for new, begin, _ in parts:
            new = new.replace(b" ", space)
            out.append(new)
            origin += [begin] * len(new)
        if parts and self.spec.add_dummy_prefix and self.suffix:
            out.append(space)
            origin += [end] * len(space)
        return b"".join(out).decode(), np.array([*origin, end], np.int64)

    @staticmethod
    def _single_spaces(parts: list[tuple[bytes, int, int]]) -> list[tuple[bytes, int, int]]:
        """Drop leading and trailing spaces and all but the first of a run."""
        out, after_space = [], True
        for new, begin, end in parts:
            if after_space:
                new = new.lstrip(b" ")
            if new:
                after_space = new.endswith(b" ")
                out.append((new, begin, end))
        while out and out[-1][0].endswith(b" "):
            new, begin, end = out.pop()
            if new.rstrip(b" "):
                out.append((new.rstrip(b" "), begin, end))
        return out

    def _spaces_only(self, text: str, data: bytes) -> tuple[str, np.ndarray]:
        if not data:
            return "", np.zeros(1, np.int64)
        widths = np.where(np.frombuffer(data, np.uint8) == 0x20, len(SPACE), 1)
        origin = np.repeat(np.arange(len(data)), widths)
        new = text.replace(" ", "▁")
        if self.spec.add_dummy_prefix:
            pad = np.full(len(SPACE), len(data) if self.suffix else 0)
            new, origin = (new + "▁", np.append(origin, pad)) if self.suffix else ("▁" + new, np.append(pad, origin))
        return new, np.append(origin, len(data))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
        """Per text: ids, first source byte and end byte of every piece, decoded text."""
        normal = [self.normalise(t) for t in texts]
        out = []
        all_ids = self.segmenter.encode([t for t, _ in normal], num_threads=1)
        for (new, origin), ids, decoded in zip(normal, all_ids, self.whole.decode(all_ids), strict=True):
            at = np.array(ids, np.int32)
            if self.unknown in at:  # an unknown piece is as long as the text that it stands for
                pieces = self.segmenter.encode(new, out_type="immutable_proto").pieces
                ends = np.cumsum([len(p.surface.encode()) for p in pieces])
            else:
                ends = np.cumsum(self.lengths[at])
            begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            out.append((at, origin[begins].astype(np.int32), origin[ends].astype(np.int32), decoded))
        return out


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids, starts and ends (source bytes of every piece), decoded.

    A null text counts as empty and has no pieces.  Repeated rows are encoded
    as often as they occur; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep_one(("pieces", hash(model)), lambda: PieceEncoder(model))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for begin, end in slices(texts, 2_000_000):
                ids, starts, ends, decoded = zip(*encoder.encode(texts[begin:end]), strict=True)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32()))
                         for x in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), *lists,
                                                  pa.array(decoded, pa.string())],
                                                 ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; report the number of pieces and digests of ids and decoded text."""
    pieces = encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file(PIECE_MODEL))
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.element_at("ends", F.when(F.size("ends") > 0, -1)), F.lit(0)).alias("source_bytes"))
