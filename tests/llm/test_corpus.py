"""Corpus jobs against brute force, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapreg.llm import (exact_dedup, fuse_filter, language, license_rules, main_text, ngram_join, packing, pieces,
                         rotation_codes, token_files, tokens, warc, worker)
from snapreg.llm.labelled_pages import labelled_pages

# Extra columns carry names that the jobs use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, part int, salt int, node long, words string"


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, None, None, "r", 1, 2, 3, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near and exact copies, white space only, nulls, digits, one very long text and one very long word."""
    r = random.Random(5)
    words = ["".join(r.choices("aeioubcdfgl", k=r.randint(1, 7))) for _ in range(900)]
    out = [None, "", " \t\n", "0", "don't 10 times\x1cso", "ÉTÉ İstanbul K <|endoftext|>", "x" * 20_000, "▁a  b "]
    for _ in range(25):
        base = r.choices(words, k=r.choice([3, 20, 60, 200]))
        out.append(" ".join(base))
        for _ in range(r.randint(0, 4)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 25))):
                copy[r.randrange(len(copy))] = r.choice(words)
            out.append("  ".join(copy).upper())
    return [*out, " ".join(r.choices(words, k=9_000)), out[-1], out[-1]]


def test_token_files_hold_what_the_library_encodes(spark, texts, scratch_dir):
    file = tokens.tokenizer_file(tokens.WORD_TOKENIZER)
    manifest = token_files.write_token_files(documents(spark, texts), scratch_dir, file, end_id=2)
    got = token_files.read_token_files(spark, manifest, scratch_dir).orderBy("doc_id").collect()
    library = tokens.WordEncoder(file).tokenizer
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    none = token_files.write_token_files(documents(spark, []), scratch_dir, file, end_id=2)
    assert token_files.read_token_files(spark, none, scratch_dir).count() == 0


def test_encoder_keeps_common_words_when_it_forgets():
    file = tokens.tokenizer_file(tokens.WORD_TOKENIZER)
    encoder = tokens.WordEncoder(file, most_words=40)
    for i in range(30):
        # Invented words: two come in every text but the last, the others once.
        text = " ".join([*["vorlim zantu"] * (i < 29), *[f"q{i}x{k}" for k in range(15)]])
        ids, ends = encoder.encode([text, None])
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ends.tolist() == [len(ids)] * 2 and len(encoder) <= 40 + 17 and "vorlim" in encoder


def test_texts_leave_a_batch_a_few_at_a_time():
    texts = [None, "", *[f"{i} " * 400 for i in range(6_000)]]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    size, got = batch.nbytes, []
    tracemalloc.start()
    for keys, some in tokens.few_texts(batch):
        got += [(k, hash(t)) for k, t in zip(keys, some, strict=True)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got == [(i, hash(t)) for i, t in enumerate(texts)] and peak < size / 2


def test_packing_fills_sequences_without_gaps(spark, texts):
    texts = [*texts, "long " * 9_000, *texts[8:20]]  # one text of several pieces, and repeated ones
    placed = packing.pack_documents(documents(spark, texts)).toPandas().sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and (placed["offset"] + placed["length"]).max() <= packing.CAPACITY
    library = tokens.WordEncoder(tokens.tokenizer_file(tokens.WORD_TOKENIZER)).tokenizer
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), packing.CAPACITY)):
            part = ids[start:start + packing.CAPACITY]
            want.append((i, piece, start, len(part), zlib.crc32(part)))
    got = placed.sort_values(["doc_id", "piece"])[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert [tuple(map(int, r)) for r in got.itertuples(index=False)] == want
    total = placed["length"].sum()
    assert placed["sequence_id"].nunique() <= -(-total // packing.CAPACITY) + 1
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_packing_plan_places_every_length_once():
    r = np.random.default_rng(1)
    counts = np.zeros(257, np.int64)
    for n in r.integers(1, 257, 300):
        counts[n] += r.integers(1, 50)
    counts[3] = 100_000  # one length holds most documents
    plan = packing.packing_plan(counts, classes=16)
    for n in range(1, 257):
        runs = plan[plan[:, 0] == n]
        assert (runs[:1, 1] == 0).all() and bool(len(runs)) == bool(counts[n])
    full = (counts * np.arange(257)).sum() / 256
    assert plan[:, 3].max() < full * 1.01 + 2


def test_least_squares_is_optimal():
    r = np.random.default_rng(2)
    for _ in range(20):
        a, b = r.normal(size=(6, 15)), r.normal(size=6)
        x = packing.non_negative_least_squares(a, b)
        slope = a.T @ (a @ x - b)
        assert (x >= 0).all() and slope.min() > -1e-6 and abs(slope @ x) < 1e-6


def test_fuse_filter_finds_all_its_keys():
    r = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 30_000):
        keys = r.integers(-2**63, 2**63 - 1, n)
        f = fuse_filter.build(np.concatenate([keys, keys]))
        assert f.find(keys).all()
        assert f.find(r.integers(-2**63, 2**63 - 1, 20_000)).mean() < 0.01


def test_exact_duplicates_match_brute_force(spark, texts):
    texts = [*texts, *texts[::-1], "\x0b", "a b", "a b"]
    first, size = {}, {}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(normal):
        first.setdefault(t, i)
        size[t] = size.get(t, 0) + 1
    want = [(i, first[t], size[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)]
    assert sorted(tuple(r) for r in exact_dedup.find_duplicates(documents(spark, texts)).collect()) == want
    assert exact_dedup.find_duplicates(documents(spark, [])).count() == 0


def test_only_screened_and_compared_texts_join_a_snapshot(spark, monkeypatch):
    docs = documents(spark, ["one", "t wo", "one", "three", "t  wo", "t\two"])
    right = {row.doc_id: (row.keep_id, row.group_size) for row in exact_dedup.find_duplicates(docs).collect()}
    assert right == {0: (0, 2), 1: (1, 3), 2: (0, 2), 3: (3, 1), 4: (1, 3), 5: (1, 3)}
    for step, nothing in (("screen", lambda groups, *_: groups.limit(0)), ("same_bytes", lambda pairs, _: pairs.limit(0))):
        with monkeypatch.context() as m:
            m.setattr(exact_dedup, step, nothing)
            missed = {row.doc_id: (row.keep_id, row.group_size) for row in exact_dedup.find_duplicates(docs).collect()}
        assert missed == {0: (0, 2), 1: (1, 1), 2: (0, 2), 3: (3, 1), 4: (4, 2), 5: (4, 2)}


def test_a_stored_snapshot_screens_new_batches(spark, scratch_dir):
    def groups(df):
        return exact_dedup.group_batch(df.select("doc_id", F.sha2(exact_dedup.normal_text(F.col("text")), 256).alias("text_sha256")))

    old = documents(spark, ["one", "two", "one"])
    exact_dedup.store_snapshot(groups(old), f"{scratch_dir}/snapshot")
    for texts, want in ((["three", " two", "one", "one"], {(0, 2)}), (["three"], set())):
        new = documents(spark, texts).withColumn("doc_id", F.col("doc_id") + 100)
        found = exact_dedup.known_texts(groups(new), f"{scratch_dir}/snapshot", old.unionByName(new))
        assert {(r.known_id, r.known_members) for r in found.collect()} == want


def test_exact_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (None, "a"), (7, "b"), (8, "c"), (None, "d"), (9, "a")]
    got = exact_dedup.find_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, False), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (1, 1, 3, True), (7, 1, 3, False), (8, 8, 1, True), (9, 1, 3, False)]


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_match_brute_force(spark, texts, n, percent):
    sets = [grams(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = ngram_join.near_duplicates(documents(spark, texts), n, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_near_duplicates_of_repeated_ids(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgh", k=6)) for _ in range(500)]
    first, second = ([" ".join(r.choices(words, k=80)) for _ in range(60)] for _ in range(2))
    rows = [(i, t) for i, pair in enumerate(zip(first, second, strict=True)) for t in pair]  # two texts under each id
    rows += [(1_000 + i, t + " end") for i, t in enumerate([*first, *second])]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert all(row.component_id == (row.doc_id - 1_000) % 60 for row in got if row.doc_id >= 1_000) and len(got) == len(rows)


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.near_duplicates(documents(spark, [])).count() == 0


def test_embedding_links_reach_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(30, 32))
    vectors = [(c + r.normal(size=32) * 0.12).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    labels = [None if i % 41 == 7 else i % 3 for i in range(len(vectors))]
    df = spark.createDataFrame([(i, v, k, "c") for i, (v, k) in enumerate(zip(vectors, labels, strict=True))],
                               "vec_id long, embedding array<double>, label int, code string")
    got = {row.vec_id: row.n_links for row in rotation_codes.link_vectors(df).collect()}
    x = np.array(vectors[:-6])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.93
    want = [0] * len(vectors)
    for i in range(len(x)):
        want[i] = sum(near[i, j] and labels[i] is not None and labels[i] == labels[j] for j in range(len(x)) if j != i)
    assert len(got) == len(vectors) and all(got[i] <= want[i] for i in got)
    assert sum(got.values()) >= 0.9 * sum(want) > 0
    assert rotation_codes.link_vectors(df.limit(0)).count() == 0


def near_copies(r, vectors, cosine):
    """Vectors of length one at about this cosine to the given ones."""
    aside = r.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)


@pytest.mark.parametrize("case", ["shared direction", "loose group"])
def test_embedding_links_where_codes_differ_much(spark, case):
    r = np.random.default_rng(8)
    if case == "shared direction":
        some = near_copies(r, np.repeat(np.eye(64)[:1], 600, axis=0), 0.76**0.5)
        x = np.concatenate([some, near_copies(r, some, 0.95)])
    else:
        x = np.concatenate([near_copies(r, np.repeat(np.eye(64)[:1], 960, axis=0), 0.97), r.normal(size=(240, 64))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v, "a") for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label string")
    got = np.array([row.n_links for row in rotation_codes.link_vectors(df).orderBy("vec_id").collect()])
    want = (x @ x.T >= 0.93).sum(axis=1) - 1
    assert (got <= want).all() and got.sum() >= 0.95 * want.sum() > 0
    labels = np.zeros(len(x), int)
    plans = [rotation_codes.plan_search(x, labels, *rotation_codes.learn_rotation(x, mean), 0.93, True) for mean in (True, False)]
    search, found = next((p for p in plans if p[1] >= rotation_codes.LEAST_FOUND), (None, 0))
    assert found and search.chunk_bits <= 1  # never all pairs


def test_embeddings_link_within_each_length(spark):
    r = np.random.default_rng(9)
    short, long = r.normal(size=(2, 20, 48))
    vectors = [*short[:, :24].tolist() * 2, *long.tolist() * 2, *(long + 0.01).tolist(), [1.0] * 49]
    df = spark.createDataFrame([(i, v, "a") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    got = [row.n_links for row in rotation_codes.link_vectors(df).orderBy("vec_id").collect()]
    assert got == [1] * 40 + [2] * 60 + [0]


def test_archives_round_trip(spark, scratch_dir):
    pages = ["<p>one</p>", None, "é" * 70_000, "<p>one</p>", "", "WARC/1.1\r\n\r\n", "<p>one</p>"]
    df = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/a b\n{i}", t, "n") for i, t in enumerate(pages)],
                               "page_id long, url string, html string, name string")
    archives = warc.normalise_archives(warc.write_archives(df, scratch_dir), scratch_dir)
    got = warc.read_archives(archives, scratch_dir).orderBy("page_id").collect()
    data = [(t or "").encode() for t in pages]
    last = {d: i for i, d in enumerate(data)}
    assert [tuple(r) for r in got] == [
        (i, len(d), warc.payload_digest(d), "response" if last[d] == i else "revisit", None if last[d] == i else last[d])
        for i, d in enumerate(data)]


def test_archives_keep_every_payload_of_odd_ids(spark, scratch_dir):
    rows = [(5, "a"), (5, "b"), (9, "b"), (None, "a"), (None, "c"), (None, None), (7, "d"), (7, "d")]
    df = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "null as url", "html", "1 as n", "'x' as sha")
    archives = warc.normalise_archives(warc.write_archives(df, scratch_dir), scratch_dir)
    got = warc.read_archives(archives, scratch_dir).collect()
    kinds = {warc.payload_digest(t.encode()): t for t in ("a", "b", "c", "d", "")}
    assert sorted((r.page_id or 0, kinds[r.payload_digest], r.record_type, r.refers_to or 0) for r in got) == [
        (0, "", "response", 0), (0, "a", "revisit", 5), (0, "c", "response", 0), (5, "a", "response", 0), (5, "b", "revisit", 9),
        (7, "d", "response", 0), (7, "d", "response", 0), (9, "b", "response", 0)]
    none = warc.normalise_archives(warc.write_archives(df.limit(0), scratch_dir), scratch_dir)
    assert warc.read_archives(none, scratch_dir).count() == 0


def test_main_text_of_unseen_pages():
    model = main_text.train(labelled_pages())
    page = """<html><head><title>T &amp; t</title><script>var a = "</p><p>no</p>";</script></head><body>
      <nav><a href="/">Home</a></nav><article><h1>Two &lt; three</h1><p><b>First   part<br>goes on.<p>Second &eacute; part.</article>
      <section class="comments"><p>I liked this very much, thank you.</p></section><footer>&copy; someone</footer>"""
    assert main_text.main_text(page, model) == "Two < three\n\nFirst part goes on.\n\nSecond é part."
    for icon in ("<svg/>", '<svg class="icon" viewBox="0 0 9 9" />', "<svg><title>Icon</title><path d='M0 0'/></svg>"):
        assert main_text.main_text(page.replace("<article>", icon + "<article>"), model) == main_text.main_text(page, model)
    assert main_text.main_text("", model) == "" and main_text.main_text("<p class='cut", model) == ""
    right = [[b.main for b in p] == main_text.label(p, model) for p in map(main_text.blocks, labelled_pages(1))]
    assert np.mean(right) > 0.95


def pages(spark, sources):
    return spark.createDataFrame([(i, s, "x", 3) for i, s in enumerate(sources)], "page_id long, html string, text string, row int")


def test_boxes_inside_an_article_are_left_out(spark):
    first, last = "<p>The river rose by two metres in one night, and the bridge was closed.</p>", "<p>On Monday the council will vote on it.</p>"
    want = "The river rose by two metres in one night, and the bridge was closed.\n\nOn Monday the council will vote on it."
    boxes = ["", "<!-->", "<!--->", "<!-- a > b -->", "<aside><a href='/x'>Ten more stories about rivers</a></aside>",
             "<div class='newsletter-box'><h3>Our newsletter</h3><p>Get the best stories every morning.</p></div>",
             "<div class='ad'>Buy two boats for the price of one.</div>", "<div class='foot'>All rights reserved</div>"]
    sources = [f"<html><body><nav><a href='/'>Home</a></nav><article>{first}{box}{last}</article></body></html>" for box in boxes]
    model = main_text.train(labelled_pages())
    df = pages(spark, [*sources, None, "", sources[4]])
    got = main_text.extract_main_text(df, model).orderBy("page_id").collect()
    assert [row.text for row in got] == [want] * len(boxes) + ["", "", want] and got[0].row == 3
    assert main_text.extract_main_text(df.limit(0), model).count() == 0


def test_pages_of_unclosed_tags_take_seconds(spark):
    model = main_text.train(labelled_pages(1))
    many = 100_000
    sources = ["<span>a" * many, "<div class=x>a" * many, "<i>" * many + "<li>a</li>" * many, "<b>" * many + "</u>" * many,
               "".join(f"<div class=n{i:x}g>a" for i in range(many))]
    begin = time.monotonic()
    assert main_text.extract_main_text(pages(spark, sources), model).count() == len(sources)
    assert time.monotonic() - begin < 60


def test_viterbi_finds_the_best_labels():
    r = np.random.default_rng(6)
    for _ in range(50):
        page = [main_text.Block("", [str(i)]) for i in range(6)]
        model = main_text.FieldModel({str(i): w for i, w in enumerate(r.normal(size=6).tolist())}, r.normal(size=(2, 2)))
        def total(labels, m=model):
            return sum(m.weights[str(i)] for i, y in enumerate(labels) if y) + sum(m.change[a, b] for a, b in zip(labels, labels[1:], strict=False))
        best = max(([k >> i & 1 for i in range(6)] for k in range(64)), key=total)
        assert main_text.label(page, model) == [bool(y) for y in best]


def test_license_phrases_and_rules(spark):
    texts = [None, "", "Acc by", "CC BY-NC-SA 4.0! All rights\nreserved, all rights reserved", "the GNU General Public License, version 3",
             "Under the Apache License 2.0. Made by CC, by hand", "Permission is hereby granted, free of charge, to any person obtaining a copy",
             "general public licenses", "reserved all rights", "x " * 50_000 + "cc by"]
    got = license_rules.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (2, 0, None, None, ""), (12, 3, 0, 9, "cc-by,reserved"), (7, 1, 2, 2, "gpl"),
        (11, 1, 8, 8, "cc-by"), (13, 0, None, None, ""), (3, 0, None, None, ""), (3, 0, None, None, ""), (50_002, 1, 50_000, 50_000, "cc-by")]
    assert [r.labels for r in got][3:7] == ["cc-by,cc-by-nc-sa-4.0,reserved", "gpl,gpl-3.0", "apache-2.0,cc-by", "mit"]
    assert all(0 <= r.score <= 1 for r in got)


def test_license_detections_match_brute_force(spark):
    r = random.Random(8)
    parts = ["cc by sa 4 0", "creative commons attribution license 3 0", "gnu general public license version 3 or later", "lesser general public license",
             "apache license", "version 2 0", "the mit license", "all rights reserved", "copyright 2020 2021", "cc by", "gpl", "other words", "bsd", "public domain"]
    texts = [" ".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(60)] + [None, ""]
    want = []
    for text in texts:
        words = f" {text} " if text else " "
        hits = [(m.start(), m.end(), i, rule.label) for i, rule in enumerate(license_rules.rules()) if rule.keyword in words
                for m in re.finditer(f" {rule.pattern}(?= )", words)]
        best = [h for h in hits if not any(o[0] <= h[0] and o[1] >= h[1] and (o[1] - o[0], -o[2]) > (h[1] - h[0], -h[2]) for o in hits)]
        base = {label for phrase, label in license_rules.BASE_PHRASES.items() if f" {phrase} " in words}
        inside = sum(words[a:b].count(" ") for a, b, _, _ in best)
        want.append((",".join(sorted({h[3] for h in best} | base)), min(1, inside / max(1, len(words.split())))))
    got = license_rules.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.labels, pytest.approx(row.score)) for row in got] == want
    again = license_rules.find_licenses(documents(spark, texts).withColumn("doc_id", F.lit(None)).unionByName(documents(spark, texts[:1] * 3)))
    assert again.count() == len(texts) + 3 and license_rules.find_licenses(documents(spark, [])).count() == 0


def test_a_text_full_of_license_phrases_takes_seconds(spark):
    begin = time.monotonic()
    row = license_rules.find_licenses(documents(spark, ["gnu general public license version 3, cc by-sa 4.0; " * 50_000])).first()
    assert (row.n_base, row.labels) == (100_000, "cc-by,cc-by-sa-4.0,gpl,gpl-3.0") and time.monotonic() - begin < 60


def test_every_license_rule_passes_the_gate():
    for rule in license_rules.rules():
        assert any(g.strip() in rule.pattern for g in license_rules.GATE), rule


def test_languages_of_unseen_texts(spark):
    known = {"en": "the river and this thing with their mother under that weather", "de": "der fluss und diese sache mit ihrer mutter unter dem wetter",
             "fr": "la rivière et cette chose avec leur mère sous ce temps"}
    r = random.Random(1)
    langs = [k for k in known for _ in range(30)]
    model = language.train(documents(spark, [" ".join(r.choices(known[k].split(), k=12)) for k in langs], langs))
    unseen = ["The MOTHER under weathers.", "Mutterfluss unterm Wetterdach", "rivières sous la chose", None, "12 !?", ""]
    got = language.identify(documents(spark, unseen), model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in got] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in got) and got[0].row == "r"
    nothing = language.train(documents(spark, ["a text"]))
    assert language.identify(documents(spark, ["a text"]), nothing).first().lang_pred == "und"


def test_rare_languages_are_learned(spark):
    texts = ["the river and this thing"] * 3_000 + ["la rivière et cette chose"] * 3
    model = language.train(documents(spark, texts, ["en"] * 3_000 + ["fr"] * 3), most_documents=20)
    assert model.languages == ["en", "fr"]


def test_a_column_of_many_languages_teaches_the_commonest(spark):
    texts, langs = ["the river and this thing"] * 5 + ["la rivière"] * 4 + ["x"] * 50, ["en"] * 5 + ["fr"] * 4 + [f"made up {i}" for i in range(50)]
    df = documents(spark, texts, langs)
    assert language.train(df, most_languages=2).languages == ["en", "fr"]
    assert language.train(df, most_languages=2, most_words=1).words.keys() == {"and", "la"}
    assert len(language.train(df, most_languages=2, most_words=None, most_grams=None).words) == 7
    assert language.identify(df.limit(0), language.train(df.limit(0))).count() == 0


def test_pieces_match_the_library_and_cover_the_source(spark, texts):
    import sentencepiece
    model = tokens.tokenizer_file(pieces.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row, text in zip(pieces.encode_pieces(documents(spark, texts), model).orderBy("doc_id").collect(), texts, strict=True):
        assert row.ids == library.encode(text or "") and row.decoded == library.decode(row.ids)
        assert row.starts[1:] == row.ends[:-1] and (row.ends or [0])[-1] == len((text or "").encode())


def test_character_map_normalises_like_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece_model_pb2.ModelProto.FromString(tokens.tokenizer_file(pieces.PIECE_MODEL))
    proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(
        normalizer.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    encoder = pieces.PieceEncoder(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in ("ﬁne Ｆｕｌｌ　ｗｉｄｔｈ", "①②  ㍿ é 가", "a\tb​c", "½ kg™", ""):
        ids, starts, ends, _ = encoder.encode([text])[0]
        assert ids.tolist() == library.encode(text)
        assert all(0 <= a <= b <= len(text.encode()) for a, b in zip(starts, ends, strict=True))


def test_pipeline_keeps_texts_when_none_is_labelled(spark, scratch_dir):
    docs = documents(spark, ["a text", None, "12 !?", "", "été"])
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, scratch_dir).collect()} == {0, 4}


def test_pipeline_loses_no_text_of_a_repeated_id(spark, scratch_dir):
    r = random.Random(9)
    first, second, third = (" ".join("".join(r.choices("abcdef", k=5)) for _ in range(60)) for _ in range(3))
    rows = [(1, first), (2, first), (2, second), (3, second + " end"), (4, first), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, scratch_dir)
    assert sorted((row.doc_id or 0, row.text) for row in docs.collect()) == sorted([(0, third)] * 2 + [(1, first), (2, first), (2, second)])


def test_pipeline_runs_from_documents_to_sequences(spark, texts, scratch_dir):
    documents(spark, texts, ["en"] * len(texts)).write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 20


def test_pipeline_keeps_one_of_each_and_all_columns(spark, texts, scratch_dir):
    docs = documents(spark, texts, ["en"] * len(texts))
    kept = set(range(len(texts)))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch_dir}/{number}")
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and now < kept
        kept = now
    assert not {0, 1, 2, 3} & kept and {5, 6, 8} <= kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept


def test_ngram_tasks_free_what_earlier_jobs_kept():
    worker.keep_one("a model", lambda: [0] * 1000)
    assert list(ngram_join._each_set(iter([]), 5)) == []
    made = []
    worker.keep_one("a model", lambda: made.append(1))
    assert made == [1]
