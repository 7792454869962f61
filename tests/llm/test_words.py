"""Operators on the words of a corpus against brute force.

The texts are made up for these tests; they hold nulls, empty texts, repeated
rows, marks between words and letters beyond ASCII.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateloom.llm import collocations, decontamination, spelling_variants
from rateloom.llm.letter_tree import LetterTree
from rateloom.llm.suffix_sort import frequent_prefixes

SCHEMA = "doc_id long, text string, lang string, word string, n long"  # names that the operators use themselves
TO_LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def make_rows(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    stems = ["".join(r.choices("abeéßÀ", k=r.randint(1, 7))) for _ in range(60)]
    words = stems + [w[:i] + r.choice(["", "x", "é"]) + w[i + 1:] for w in stems for i in range(len(w))]
    weights = [20] * len(stems) + [1] * (len(words) - len(stems))
    rows = []
    for i in range(n):
        parts = r.choices(words, weights, k=r.randint(0, 60))
        text = "".join(w + r.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "7 ", "-"]) for w in parts)
        rows.append((i, text, r.choice(["en", "de", None]), "x", 1))
    return rows + rows[:3] + [(None, "no id", "en", None, None), (n, None, None, None, None), (n + 1, "", "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = make_rows(5, 150)
    return rows, spark.createDataFrame(rows, SCHEMA)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell", [1 << 14, 30])
def test_spelling_variants(spark, docs, monkeypatch, cell):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell)
    rows, df = docs
    counts = Counter(w for r in rows for w in re.findall("[a-zÀ-ÿ]+", (r[1] or "").translate(TO_LOWER)))
    words = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len({e[2] for e in expected}) < len(expected)
    found = spelling_variants.spelling_variants(spark, df, shortest=3, least=2).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert spelling_variants.spelling_variants(spark, df.limit(0)).count() == 0


def test_letter_tree_of_long_and_alike_words():
    r = random.Random(3)
    words = sorted({"".join(r.sample("aabbccdd", 8)) for _ in range(400)})  # one point, many orders
    tree = LetterTree(np.array([w.encode() for w in words]), 8)
    found = {(words[q], words[f]) for qs, fs in tree.near(np.array([w.encode() for w in words]), 8) for q, f in zip(qs, fs)}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}
    long = "a" * 3000
    tree = LetterTree(np.array([(long + "b").encode()]), 3001)
    assert [q.tolist() for q, _ in tree.near(np.array([long.encode()]), 3000)] == [[0]]


def test_benchmark_passages(spark, docs):
    rows, df = docs
    r = random.Random(8)
    texts = [re.sub("[a-z]+", lambda m: m[0].upper(), row[1]) for row in r.sample(rows[:150], 12)]
    items = [(f"i{i}", t[len(t) // 3:]) for i, t in enumerate(texts)] + [("i0", "abé"), ("i1", texts[0]), (None, texts[2]), ("z", None), ("y", " - ")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    held = defaultdict(set)
    for item_id, text in items:
        w = word.findall((text or "").translate(TO_LOWER))
        size = min(6, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            held[tuple(w[i:i + size])].add(item_id)
    expected = []
    for row in rows:
        w = word.findall((row[1] or "").translate(TO_LOWER))
        found = [(i, k) for k in {len(x) for x in held} for i in range(len(w) - k + 1) if tuple(w[i:i + k]) in held]
        names = set().union(*(held[tuple(w[i:i + k])] for i, k in found)) - {None}
        expected.append((row[0] if row[0] is not None else -1, len(w), len({j for i, k in found for j in range(i, i + k)}), sorted(names)))
    table = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, size int")
    found = decontamination.find_passages(spark, df, table, 6).collect()
    assert sorted((-1 if x["doc_id"] is None else x["doc_id"], x["n_words"], x["n_hit"], x["items"]) for x in found) == sorted(expected)
    assert sum(e[2] > 0 for e in expected) > 8
    assert decontamination.find_passages(spark, df, table.limit(0)).where("n_hit = 0 AND size(items) = 0").count() == len(rows)
    assert decontamination.find_passages(spark, df.limit(0), table).count() == 0


@pytest.mark.parametrize("task", [1 << 21, 500])
def test_collocations(spark, docs, monkeypatch, task):
    monkeypatch.setattr(collocations, "TASK_SUFFIXES", task)
    rows, _ = docs
    # one pair of words begins a third of all phrases, and a language is named like a word
    rows = rows + [(1, "de en " + w, lang, None, None) for lang in ("de", "en") for w in ("de en a b c", "x. y", "de de de", "en de") for _ in range(60)]
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    expected = []
    for lang, f in counts.items():
        phrases = {p for p in f if len(p) > 1 and f[p] >= 4}
        inside = {p[i:i + k] for p in phrases for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i:i + k]]}
        scored = []
        for p in phrases - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:50])]
    df = spark.createDataFrame(rows, SCHEMA)
    found = collocations.phrase_collocations(spark, df, least=4, top=50).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert collocations.phrase_collocations(spark, df.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    rows = [(10**13 + 7, 3 * 10**13 + 1, 2 * 10**13 + 9, 10**13 + 11), (100, 10**15, 101, 103), (3, 7, 3, 7)]
    df = spark.createDataFrame(rows, "a long, n long, l long, r long")
    found = df.select(collocations.surprise(*map(F.col, "anlr"))).collect()
    assert [x[0] for x in found] == [1000 * a * n // (left * right) for a, n, left, right in rows]


def test_counts_of_weighted_suffixes():
    r = np.random.default_rng(1)
    rows = r.integers(1, 4, (5, 300)).astype(np.uint64)
    rows[3:, ::3] = 0
    weights = r.integers(1, 4, 300).astype(np.uint32)
    expected = Counter()
    for row, weight in zip(rows.T.tolist(), weights.tolist()):
        for k in range(2, 6 if row[3] else 4):
            expected[tuple(row[:k])] += weight
    found = {tuple(rows[:k, row].tolist()): n for row, k, n in frequent_prefixes(rows, weights, 9, np.zeros(300, np.uint8))}
    assert found == {p: n for p, n in expected.items() if n >= 9}
