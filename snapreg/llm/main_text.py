"""The main text of web pages, by a conditional random field over blocks.

A page becomes the list of its leaf blocks: runs of text that no block-level
tag interrupts, each with the tags and class names around it.  A linear-chain
conditional random field scores every block as main text or not from those
and from the text's shape, plus the change from one block to the next; the
best labelling of the whole page is found by Viterbi's algorithm.  The model
is trained on small labelled pages when a job starts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.llm.labelled_pages import labelled_pages

# <!--> and <!---> are whole, empty comments.
TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template title svg iframe textarea select object head".split())
# A start tag here ends an open element of the same kind: <p>one<p>two.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol pre section table ul".split())


@dataclass
class Block:
    text: str
    features: list[str] = field(default_factory=list)
    main: bool = False


class _Open:
    """The elements open at one place of a page, with running counts, so that no block walks through all of them."""

    def __init__(self, known: Container[str] | None):
        self.known = known
        self.stack: list[tuple[str, tuple[str, ...], bool]] = []  # (tag, features of the tag, labelled as main text)
        self.tags: Counter[str] = Counter()
        self.features: dict[str, int] = {}
        self.main = 0
        self.blocks: list[int] = []  # places of the elements that are not inline
        self.named: list[int] = []  # places of the elements with a known class, id or role

    def start(self, tag: str, attributes: str) -> None:
        names = [f"tag {tag}"] if tag not in INLINE else []
        for a, b, c in NAMES.findall(attributes):
            names += [f"name {x}" for x in re.split(r"[^a-z]+", (a or b or c).lower()) if len(x) > 1]
        if self.known is not None:
            names = [n for n in names if n in self.known]
        if tag not in INLINE:
            self.blocks.append(len(self.stack))
        if any(n.startswith("name") for n in names):
            self.named.append(len(self.stack))
        for n in names:
            self.features[n] = self.features.get(n, 0) + 1
        self.tags[tag] += 1
        self.stack.append((tag, tuple(names), "data-main" in attributes))
        self.main += self.stack[-1][2]

    def cut(self, size: int) -> None:
        """Close elements until ``size`` are open."""
        while len(self.stack) > size:
            tag, names, main = self.stack.pop()
            self.tags[tag] -= 1
            self.main -= main
            for n in names:
                self.features[n] -= 1
                if not self.features[n]:
                    del self.features[n]
        for places in (self.blocks, self.named):
            while places and places[-1] >= size:
                places.pop()

    def end(self, tag: str) -> None:
        """Close the innermost open element of this kind with all inside it; without one, nothing happens."""
        if self.tags[tag]:
            size = len(self.stack) - 1
            while self.stack[size][0] != tag:
                size -= 1
            self.cut(size)

    def inner(self) -> str:
        return self.stack[self.blocks[-1]][0] if self.blocks else ""

    def nearest_names(self) -> list[str]:
        """The names of the innermost element that has any."""
        return [f"nearest {n}" for n in self.stack[self.named[-1]][1] if n.startswith("name")] if self.named else []


def blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """The page's visible text blocks in order, white space and character references resolved.

    With ``known``, only these tag and name features are kept.
    """
    out: list[Block] = []
    opened = _Open(known)
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            block = Block(text, sorted(opened.features), opened.main > 0)
            block.features += [f"in {opened.inner()}", *opened.nearest_names(), *_shape(text, linked)]
            out.append(block)
        parts.clear()
        linked = 0

    while at < len(page):
        found = TAG.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            parts.append(text)
            if opened.tags["a"]:
                linked += len(text)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if found[1]:
            opened.end(tag)
            continue
        if tag == "svg" and found[3].endswith("/"):  # <svg ... /> has no content and no end tag
            continue
        if tag in UNSEEN and tag != "head":
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        closes = CLOSES.get(tag, ()) or (("p",) if tag in ENDS_PARAGRAPH else ())
        if opened.inner() in closes:
            opened.cut(opened.blocks[-1])
        opened.start(tag, found[3] or "")
    flush()
    return out


def _shape(text: str, linked: int) -> list[str]:
    """Features of the text itself: length, links, end, and signs of a notice."""
    words = text.count(" ") + 1
    out = [f"words {min(words, 64).bit_length()}", f"links {min(4, 4 * linked // len(text))}"]
    if text[-1] in ".!?…\"”»":
        out.append("sentence")
    if "©" in text or "®" in text:
        out.append("copyright sign")
    if "," in text:
        out.append("comma")
    return out


@dataclass
class FieldModel:
    """Weight of every feature for main text, and of the four changes between neighbours."""

    weights: dict[str, float]
    change: np.ndarray


def train(pages: Iterator[str], rounds: int = 80, rate: float = 0.3, decay: float = 2e-5) -> FieldModel:
    """Maximise the likelihood of the labelled pages' labels by gradient ascent with momentum and a small penalty on weights."""
    data = [b for b in map(blocks, pages) if b]
    names = {f: i for i, f in enumerate(sorted({f for page in data for b in page for f in b.features}))}
    inputs = []
    for page in data:
        x = np.zeros((len(page), len(names)))
        for i, b in enumerate(page):
            x[i, [names[f] for f in b.features]] = 1
        inputs.append((x, np.array([int(b.main) for b in page])))
    weights, change = np.zeros(len(names)), np.zeros((2, 2))
    speed, speed_change = np.zeros_like(weights), np.zeros_like(change)
    total = sum(len(y) for _, y in inputs)
    # Rare features take larger steps, or they would hardly move.
    scale = np.sqrt(total * sum(x.sum(axis=0) for x, _ in inputs))
    for _ in range(rounds):
        up, up_change = -decay * total * weights, -decay * total * change
        for x, y in inputs:
            alone, pairs = _marginals(x @ weights, change)
            up += (y - alone) @ x
            np.add.at(up_change, (y[:-1], y[1:]), 1)
            up_change -= pairs
        speed = 0.9 * speed + rate * up / scale
        speed_change = 0.9 * speed_change + rate * up_change / total
        weights += speed
        change += speed_change
    return FieldModel(dict(zip(names, weights.tolist(), strict=True)), change)


def _marginals(scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: every block's chance of being main text, and the expected changes."""
    own = np.exp(np.stack([np.zeros_like(scores), np.clip(scores, -30, 30)], axis=1))
    step = np.exp(change)
    n = len(own)
    forward, backward = np.ones((n, 2)), np.ones((n, 2))
    forward[0] = own[0] / own[0].sum()
    for i in range(1, n):
        forward[i] = forward[i - 1] @ step * own[i]
        forward[i] /= forward[i].sum()
    for i in range(n - 2, -1, -1):
        backward[i] = step @ (own[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    both = forward * backward
    pairs = forward[:-1, :, None] * step * (own[1:] * backward[1:])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def label(page: list[Block], model: FieldModel) -> list[bool]:
    """The likeliest labels of all blocks together (Viterbi); of equals, not main text."""
    if not page:
        return []
    (stay_out, enter), (leave, stay_in) = model.change.tolist()
    out, inside, back = 0.0, 0.0, []
    for i, block in enumerate(page):
        score = sum(model.weights.get(f, 0.0) for f in block.features)
        if i:
            from_in = (inside + leave > out + stay_out, inside + stay_in > out + enter)
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
            back.append(from_in)
        inside += score
    labels = [inside > out]
    for from_in in reversed(back):
        labels.append(from_in[labels[-1]])
    return labels[::-1]


def main_text(page: str, model: FieldModel) -> str:
    found = blocks(page, model.weights)
    return "\n\n".join(b.text for b, main in zip(found, label(found, model), strict=True) if main)


def extract_main_text(pages: DataFrame, model: FieldModel, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Replace the page source by its main text in ``out_col``; other columns stay.

    A null or empty page, or one without main text, gives an empty text;
    repeated rows have equal texts, and an empty table stays empty.
    """
    kept = [c for c in pages.columns if c not in (html_col, out_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", model) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(html_col).cast("string").alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(extract, f"row {kind}, text string").select("row.*", F.col("text").alias(out_col))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train(labelled_pages())).withColumn("n_chars", F.length("text").cast("long"))
