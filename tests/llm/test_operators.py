"""The corpus operators against brute force, on small invented texts.

The rows hold nulls, empty and repeated documents, ties and long texts; all
of it is made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateloom.llm import (
    compression_classifier, line_cleaning, line_dedup, ngram_join, permutation_index, retrieval_packing,
    substring_dedup, token_files, url_filter, word_bpe)
from rateloom.llm.components import connected_components
from rateloom.llm.elias_fano import EliasFano, encode
from rateloom.llm.run_length_index import RunLengthIndex
from rateloom.llm.url_filter import Rule

SCHEMA = "doc_id long, text string, place string, row long"  # names that the operators use themselves
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "one two"), (6, "é ́x Ω—ß " * 3), (None, "no id at all here")]


def make_texts(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(120)]
    base = [" ".join(r.choices(words, k=r.randint(3, 90))) for _ in range(n)]
    near = []
    for text in base:
        for _ in range(r.randint(0, 3)):
            parts = text.split(" ")
            for _ in range(r.randint(0, 2)):
                parts[r.randrange(len(parts))] = r.choice(words)
            near.append(" ".join(parts))
    return [t.replace(" ", "\n", 1) if i % 3 else t for i, t in enumerate(base + near)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = ODD + [(10 + i, t) for i, t in enumerate(make_texts(3, 60))] + [(900, "tick tock " * 3000)]
    return [(i, t) for i, t in rows], spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_match_lengths():
    r = np.random.default_rng(1)
    for _ in range(60):
        text = r.integers(1, r.integers(2, 5), r.integers(1, 50))
        n, s = len(text), text.tolist()

        def common(i, j):
            k = 0
            while max(i, j) + k < n and s[i + k] == s[j + k]:
                k += 1
            return k

        expected = [max([common(i, j) for j in range(n) if j != i], default=0) for i in range(n)]
        assert RunLengthIndex(text).longest_matches().tolist() == expected


def test_match_lengths_of_a_long_text():
    part = np.random.default_rng(2).integers(1, 200, 1 << 20)
    text = np.concatenate([part, [0], part[:-1], [201, 0], part[5:99], [0]])
    found = RunLengthIndex(text).longest_matches()
    assert found[0] == len(part) - 1 and found[len(part) + 1] == len(part) - 1 and found[5] == len(part) - 6


@pytest.mark.parametrize("hot", [5000, 1])
def test_repeated_strings(spark, docs, hot):
    rows, df = docs
    size = 30
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    found = substring_dedup.repeated_spans(spark, df, size, hot).select("row.doc_id", "spans").collect()
    assert len(found) == len(rows)
    spans = {r["doc_id"]: r["spans"] for r in found}
    for (doc_id, text), d in zip(rows, data):
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                covered[i:i + size] = True
        assert substring_dedup.without_spans(text, spans[doc_id]) == bytes(np.frombuffer(d, np.uint8)[~covered])
    assert substring_dedup.repeated_spans(spark, empty(spark), size).count() == 0


def test_line_counts(spark, docs):
    rows, df = docs
    found = {r["doc_id"]: r for r in line_cleaning.clean_documents(df).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert line_cleaning.clean_documents(empty(spark)).count() == 0


def test_line_rules(spark):
    lines = {"This is a plain sentence about rivers.": False, "HOME!! NEWS!! SHOP!! LOGIN!!": True,
             "home | news | shop | about": True, "All rights reserved.": True, "a$$$ b### c%%% d&&&": True}
    df = spark.createDataFrame(list(lines.items()), "line string, expected boolean")
    assert df.where(line_cleaning.line_fails(F.col("line")) != F.col("expected")).count() == 0


def test_urls(spark):
    rules = (Rule("allow", "com", "/"), Rule("block", "a.com", "/x/"), Rule("allow", "www.a.com", "/x/"))
    urls = ["http://A.com/x/1", "https://www.a.com/x/1?q=1", "http://b.a.com/y#z", "http://a.com", "nothing", None, "http://bcom/x/", "http://q.org/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 3)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == 3 * len(urls)
    assert [found[i]["rule"] for i in range(8)] == ["a.com/x/", "www.a.com/x/", "com/", None, None, None, None, None]
    assert [found[i]["host"] for i in (0, 3, 4, 5)] == ["a.com", "a.com", "", ""]
    assert {r["verdict"] for r in found.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("n, percent, large", [(4, 85, 1024), (4, 85, 1), (2, 70, 1)])
def test_similar_documents(spark, docs, n, percent, large):
    rows, df = docs
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    found = ngram_join.similar_documents(spark, df, n, percent, large).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert ngram_join.similar_documents(spark, empty(spark), n, percent).count() == 0


def test_pairs_above_the_bound_share_a_key():
    r = np.random.default_rng(5)
    for percent in (80, 85):
        blocking = ngram_join.Blocking(percent)
        for _ in range(1500):
            size = int(r.integers(1, 80))
            grams = r.integers(0, 2**63, 2 * size + 2).astype(np.uint64)
            out = int(r.integers(0, size * (100 - percent) // percent + 1))
            a, b = np.sort(grams[:size]), np.sort(grams[out:size + int(r.integers(0, out + 1))])
            shared = len(np.intersect1d(a, b))
            if len(b) and 100 * shared >= percent * (len(a) + len(b) - shared):
                assert np.intersect1d(blocking.keys(a), blocking.keys(b)).size


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 70)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_boundaries_round_trip():
    r = np.random.default_rng(2)
    for n in (0, 1, 5, 1000):
        values = np.sort(r.integers(0, 50_000, n))
        coded = EliasFano(encode(values, 50_000))
        assert coded.values().tolist() == values.tolist() == [coded.select(i) for i in range(n)]


def test_tokens(spark, docs, scratch):
    from tokenizers import Tokenizer

    rows, df = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    for r in word_bpe.encode_documents(df, path).collect():
        own = ids[r["doc_id"]]
        assert r["ids_sha256"] == hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(own, skip_special_tokens=False).encode()).hexdigest()

    token_files.write_token_files(df, path, 2, scratch + "/tokens")
    start = 0
    found = token_files.read_token_files(spark, scratch + "/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted(ids, key=lambda i: (i is not None, i))
    for r in found:
        own = np.array(ids[r["doc_id"]] + [2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own), zlib.crc32(own))
        start += len(own)
    block = spark.read.parquet(scratch + "/tokens").where("size(doc_ids) > 1").first().asDict()
    assert token_files.document_ids(block, 1).tolist() == ids[block["doc_ids"][1]] + [2]
    token_files.write_token_files(empty(spark), path, 2, scratch + "/none")
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def test_packing(spark, docs):
    from tokenizers import Tokenizer

    rows, df = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = retrieval_packing.pack_documents(spark, df.unionByName(df), path, 1).collect()
    for doc_id, text in rows:
        own = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = [p for p in pieces if p["doc_id"] == doc_id]
        assert sum(p["length"] for p in mine) == 2 * len(own)  # every row came twice
        assert all(p["ids_crc32"] == zlib.crc32(own[p["start"]:p["start"] + p["length"]]) for p in mine)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert retrieval_packing.pack_documents(spark, empty(spark), path, 1).count() == 0


def test_line_runs(spark):
    long = "a line of more than ten words that several texts hold twice"
    rows = [(1, f"{long}\nown words here"), (2, f"first\n{long}\nlast"), (3, f"{long}\n{long}"), (4, "short line\nshort line"),
            (5, "six words in this one line\nand six words in that one"), (6, "x\nsix words in this one line\n\nand six words in that one\ny"),
            (7, None), (8, ""), (9, "six words in this one line")]
    df = spark.createDataFrame([(i, t, "p", 1) for i, t in rows], SCHEMA)
    found = {r["doc_id"]: r["left"] for r in line_dedup.delete_repeated_lines(spark, df, 10).select("row.doc_id", "left").collect()}
    assert found == {1: rows[0][1], 2: "first\nlast", 3: "", 4: rows[3][1], 5: rows[4][1], 6: "x\n\ny", 7: None, 8: "", 9: rows[8][1]}
    assert line_dedup.delete_repeated_lines(spark, empty(spark), 10).count() == 0


def test_whole_line_runs_go(spark):
    long = "a line of more than ten words that several texts hold twice"
    r = random.Random(6)
    lines = [" ".join(r.choices("abc", k=n)) for n in (1, 1, 2, 3, 4, 6, 9, 12)]
    texts = [f"{long}\nthe end", f"{long}\nthe end", f"start\n{long}\nthe end\nown"] + ["\n".join(r.choices(lines, k=r.randint(1, 9))) for _ in range(150)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        parts, gone = text.split("\n"), set()
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                run = tuple(parts[a:b])
                if len(" ".join(run).split()) >= 10:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        expected[i] = "\n".join(p for j, p in enumerate(parts) if j not in gone)
    assert expected[1] == "" and expected[2] == "start\nown"
    df = spark.createDataFrame([(i, t, "p", 1) for i, t in enumerate(texts)], SCHEMA)
    found = line_dedup.delete_repeated_lines(spark, df, 10).select("row.doc_id", "left").collect()
    assert {r["doc_id"]: r["left"] for r in found} == expected


def test_quality_on_held_out_texts(spark):
    r = random.Random(4)
    good = [" ".join(r.choices(["river", "stone", "under", "the", "walks", "a", "light"], k=60)) + "." for _ in range(150)]
    bad = [" | ".join(r.choices(["BUY", "NOW", "cheap$$$", "click", "WIN!!"], k=60)) for _ in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, None)], "doc_id long, quality int")
    held_out = compression_classifier.is_held_out(F.col("doc_id"))
    model = compression_classifier.fit(docs, labels.where(~held_out))
    scored = docs.withColumn("score", compression_classifier.quality_score(model, "text"))
    assert scored.where("score between 0 and 1").count() == 301
    tested = scored.where(held_out).join(labels, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in tested]) > 0.95
    nothing = compression_classifier.fit(docs, labels.limit(0))
    assert nothing.score(["x", None]).tolist() == [0.5, 0.5]


def test_neighbours(spark):
    r = np.random.default_rng(9)
    vectors = r.normal(size=(700, 16)) * r.uniform(0.5, 2, (700, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] + [1.0] * 15), (1080, [1.0]), (1100, vectors[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10).collect()
    ids = np.array([*range(700), 1100])
    all_vectors = np.vstack([vectors, vectors[:1]])
    hits = []
    for query in ids[ids % 20 == 0]:
        scores = all_vectors @ all_vectors[ids == query][0]
        scores[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:10]]
        mine = sorted((x["rank"], x["vec_id"]) for x in found if x["query_id"] == query)
        assert [m[0] for m in mine] == list(range(1, 11))
        hits.append(len({m[1] for m in mine} & set(best.tolist())) / 10)
    assert np.mean(hits) >= 0.9
    assert permutation_index.nearest_neighbours(df.limit(0), F.lit(True), 10).count() == 0


def test_neighbours_among_copies(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SLOT_ROWS", 4500)
    r = np.random.default_rng(12)
    vectors = r.normal(size=(9000, 16))
    vectors[r.permutation(9000)[:3000]] = vectors[0]
    # queries near the copies, some of them with nearer vectors than those
    vectors[20:2000:20] = vectors[0] + r.normal(size=(99, 16)) * 0.7
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for x in permutation_index.nearest_neighbours(df, (F.col("vec_id") % 20 == 0) & (F.col("vec_id") < 2000), 10).collect():
        found.setdefault(x["query_id"], {})[x["rank"]] = x["vec_id"]
    hits = []
    for query in range(0, 2000, 20):
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(9000), -scores))[:10]
        hits.append(len(set(found[query].values()) & set(best.tolist())) / 10)
    assert np.mean(hits) >= 0.95


def test_long_white_space_and_long_words():
    from tokenizers import Tokenizer

    from rateloom.llm.tokens import ByteEncoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, " \n" * 3000 + " end", "plain text"]
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, ByteEncoder(path).encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, coder = Tokenizer.from_file(path), word_bpe.WordBpe(path)
    r = random.Random(11)
    for word in ["".join(r.choices("abcdeinorst", k=n)) for n in (199, 200, 201, 5000, 1_000_000)] + ["ab" * 700, "é" * 301]:
        assert np.frombuffer(coder.encode_text(word)[0], "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_trees_judge_hosts_without_rules(spark):
    rules = (Rule("block", "com", "/casino/"), Rule("allow", "com", "/"))
    r = random.Random(3)
    hosts = [f"{''.join(r.choices('abcdefgh', k=7))}.{end}" for end in ("com", "org") for _ in range(40)]
    urls = [(i, f"http://{r.choice(hosts)}/{r.choice(['casino', 'news', 'help'])}/{r.randrange(9999)}") for i in range(1500)]
    found = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).where("rule IS NULL").collect()
    assert len(found) > 500
    right = [(x["verdict"] == "block") == x["path"].startswith("/casino/") for x in found]
    assert np.mean(right) > 0.95


def test_quality_is_learnt_from_the_ends_of_long_texts(spark):
    r = random.Random(5)
    plain = "the river runs under a stone bridge and the light walks on it by night".split()
    noise = "BUY cheap$$$ WIN!! click NOW 100% free### offer".split()
    # made up: all texts begin alike for 20,000 characters, and only bad ones end in advertising
    rows = [(i, " ".join(r.choices(plain, k=4500)) + " " + " ".join(r.choices(noise if i % 2 else plain, k=4500)), 1 - i % 2) for i in range(60)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:40]], "doc_id long, quality int")
    model = compression_classifier.fit(docs, labels)
    assert [s >= 0.5 for s in model.score([t for _, t, _ in rows[40:]])] == [q == 1 for _, _, q in rows[40:]]


def test_new_words_equal_the_library():
    from tokenizers import Tokenizer

    from rateloom.llm.tokens import WordEncoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, coder = Tokenizer.from_file(path), WordEncoder(path)
    r = random.Random(5)
    characters = [chr(i) for i in range(1, 0x400)]
    pieces = [a + c + b for c in characters for a, b in (("", ""), ("a", "'s"), ("É", "2"), (".", "o"))]
    pieces += ["".join(r.choices("'sStTreVEm12.-_éÉßİ́Σж<", k=r.randint(1, 12))) for _ in range(3000)]
    pieces += ["", "a<|endoftext|>b", "<|endoftext|", "é e ́", "Two words\nand\tmore space"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode_all(pieces)]
    assert found == [library.encode(p, add_special_tokens=False).ids for p in pieces]

    def whole_way(texts, **_):
        assert not texts  # Latin words are composed already, and need not be normalised one by one
        return []

    coder = WordEncoder(path)
    coder.tokenizer = type("Slow", (), {"encode_batch_fast": staticmethod(whole_way)})
    text = "Häuser, naïve 'quotes' and it's 42 $$$"
    assert np.frombuffer(*coder.encode_all([text.replace(" ", "\n")]), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
