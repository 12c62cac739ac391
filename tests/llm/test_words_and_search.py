"""Spelling variants, fingerprints and ranked search against brute force, on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from snapreg.llm import prefix_hashes, ranked_search, spelling

DOCS = "doc_id long, text string, word string, n long, score long, row string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "w", 1, 2, "r") for i, t in enumerate(texts)], DOCS)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_forms(counts, times_more=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times_more * counts[w]:
            form[w] = best
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows)


@pytest.mark.parametrize("chars_per_chunk", [16_000, 30])
def test_spelling_forms_match_brute_force(spark, monkeypatch, chars_per_chunk):
    monkeypatch.setattr(spelling, "CHARS_PER_CHUNK", chars_per_chunk)  # small chunks: blocks fall into many
    r = random.Random(3)
    counts = {}
    for _ in range(12):
        word = "".join(r.choices("abenéß", k=r.randint(1, 9)))
        counts[word] = r.choice([20, 200, 3_000])
        for _ in range(12):
            at = r.randrange(len(word) + 1)
            variant = word[:at] + r.choice(["", "a", "é", "x"]) + word[at + r.randint(0, 1):]
            counts.setdefault(variant, r.choice([1, 2, 2, 19, 200]))
    counts |= {"a" * 9_000: 500, "a" * 9_001: 5, "b" + "a" * 8_999: 50}
    counts.pop("", None)
    rows = [(w, n, "f", 7) for w, n in counts.items()] + [(None, 3, "f", 7), ("", 3, "f", 7)]
    df = spark.createDataFrame(rows, "word string, n long, form string, block int")
    assert sorted(map(tuple, spelling.spelling_forms(df).collect()), key=lambda x: x[0]) == brute_forms(counts)


def test_spelling_of_nothing(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_whole(spark):
    texts = [None, "", "Éclair ÉCLAIR don't x2yy", "éclairs; Weather weather WEATHER", "weather" * 3_000]
    words = documents(spark, texts).select(spelling.letter_runs("text", 2).alias("runs")).selectExpr("explode(runs) as word")
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{2,}", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert dict(map(tuple, spelling.count_words(words, 2, 1).collect())) == want
    assert spelling.count_words(words, 7, 2).collect() == [("weather", 3)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    words = ["".join(r.choices("aeioubcdfglé", k=r.randint(1, 7))) for _ in range(400)]
    out = [" ".join(r.choices(words, k=k)) for k in [1, 2, 5, 20, 80, 80, 300, 300, 2_000, 30_000]]
    return [*out, "", "a", "ab" * 500, "🙂 é\n" * 90, out[6]]


def test_equal_texts_have_equal_fingerprints(spark, texts):
    df = documents(spark, [*texts, None]).withColumnRenamed("row", "print")
    rows = prefix_hashes.add_fingerprints(df, {"text": "print"}).orderBy("doc_id").collect()
    assert [r.print for r in rows] == [prefix_hashes.fingerprint(t) for t in [*texts, ""]]
    assert rows[0].asDict().keys() == {"doc_id", "word", "n", "score", "print"}
    assert len({r.print for r in rows}) == len({*texts})
    assert prefix_hashes.add_fingerprints(df.limit(0), {"text": "print"}).count() == 0


def test_likeness_is_the_share_in_common(texts):
    for text in texts[3:10] + texts[12:14]:
        other = "".join(random.Random(1).choices("xyzwvk ", k=len(text)))
        mark = prefix_hashes.fingerprint(text)
        assert prefix_hashes.likeness(mark, mark) == 1
        assert prefix_hashes.likeness(mark, prefix_hashes.fingerprint(other)) < 0.05
        cut = len(text) * 3 // 4
        edited = prefix_hashes.fingerprint(text[:cut] + other[cut:])
        assert 0.5 <= prefix_hashes.likeness(mark, edited) <= 0.76
        assert prefix_hashes.likeness(mark, edited) == prefix_hashes.likeness(edited, mark)
    long, inside = texts[8], "news: " + texts[8] + " end"
    assert prefix_hashes.likeness(prefix_hashes.fingerprint(long), prefix_hashes.fingerprint(inside)) > 0.7
    assert prefix_hashes.likeness(prefix_hashes.fingerprint(""), prefix_hashes.fingerprint("a")) == 0


def test_extensions_end_where_texts_differ():
    r = random.Random(7)
    for _ in range(30):
        a = "".join(r.choices("abcd", k=r.randint(200, 90_000)))
        at = r.randrange(len(a))
        b = a[:at] + "z" + a[at + 1:]
        x, y = (prefix_hashes.Anchors(prefix_hashes.fingerprint(t)) for t in (a, b))
        last = x.common_extension(0, y, 0)
        shared = [p for p in x.places if p in y.at and p <= at]
        assert x.places[last] == shared[-1]


def test_prefix_hashes_answer_span_equality():
    codes = np.frombuffer(("abcab" * 40).encode("utf-32-le"), "<u4")
    wrapped, prime = prefix_hashes.prefix_hashes(codes)
    for i, j, n in [(0, 5, 30), (3, 8, 100), (0, 3, 2), (0, 1, 4), (1, 2, 9)]:
        equal = (codes[i:i + n] == codes[j:j + n]).all()
        for sums, base, modulus in zip((wrapped, prime), prefix_hashes.BASES, prefix_hashes.MODULI, strict=True):
            a, b = int(sums[i + n]) - int(sums[i]), int(sums[j + n]) - int(sums[j])
            assert ((a * pow(base, j - i, modulus) - b) % modulus == 0) == equal


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_search(texts, queries, k):
    held = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    documents, total = len(held), sum(c.total() for c in held.values())
    out = []
    for query, text in enumerate(queries):
        scores = Counter()
        for t in terms(text):
            having = [i for i in held if t in held[i]]
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(having) + 1)))
            for i in having:
                m = 100 - 75 + 75 * held[i].total() * documents // total
                scores[i] += weight * (1_000_000_000 * held[i][t] // (1000 * held[i][t] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("postings_per_block", [2_000_000, 50])
def test_search_matches_brute_force(spark, texts, monkeypatch, postings_per_block):
    monkeypatch.setattr(ranked_search, "POSTINGS_PER_BLOCK", postings_per_block)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)  # many rounds, also on few rows
    r = random.Random(2)
    words = texts[8].split()
    docs = [*texts, None, "One two", "one TWO", "two one!", "İ K x1"] + [" ".join(r.choices(words, k=r.randint(1, 40))) for _ in range(300)]
    docs += docs[-40:]  # repeated texts tie
    queries = ["one two", None, "", "nowhere", "x1 " + words[0], texts[4], " ".join(r.choices(words, k=30)) + " one one", "one two"]
    asked = spark.createDataFrame([(i, q, 5) for i, q in enumerate(queries)], "item_id long, text string, rank int")
    got = ranked_search.search(documents(spark, docs), asked, k=7).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_search(docs, queries, 7)


def test_search_without_documents_or_queries(spark):
    docs, asked = documents(spark, ["one"]), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0


def test_long_query_lists_are_searched_in_portions(spark, texts, monkeypatch):
    asked = spark.createDataFrame(list(enumerate(texts[:8])), "item_id long, text string")
    want = sorted(map(tuple, ranked_search.search(documents(spark, texts), asked).collect()))
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 2_000)
    assert sorted(map(tuple, ranked_search.search(documents(spark, texts), asked).collect())) == want
