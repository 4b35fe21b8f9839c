"""Spelling variants and periodic runs against plain versions, on made-up words."""

import random
import re
from collections import Counter

import numpy as np

from signlake.llm import periodic_runs, spelling


def test_spelling_variants(spark):
    rng = random.Random(4)
    # Short random words over few letters, so that many are one letter apart; some in capitals or with accents.
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(400)]
    texts = [" ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, range(1, 401), k=300)) for _ in range(20)]
    texts += [None, "", "x" * 5_000, "x" * 5_000 + "1 2, 3" + "x" * 5_000, texts[0]]

    counts = Counter()
    for text in texts:
        counts.update(w.translate({65 + i: 97 + i for i in range(26)}) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if abs(len(v) - len(w)) < 2 and one_apart(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * n:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, word int, n int")
    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert len(forms) > 50 and any(w in forms.values() for w in forms)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_neighbours_build_lists_after_the_shuffle_only(spark, capsys):
    words = spark.createDataFrame([("house", 9), ("houses", 4), ("mouse", 4), ("plant", 3)], "word string, n long")
    near = spelling.neighbours(words)
    near.explain()
    plan = capsys.readouterr().out
    assert "collect_list" in plan and "partial_collect_list" not in plan
    assert {tuple(r) for r in near.collect()} == {("house", 2, 4, "houses"), ("houses", 1, 9, "house"), ("mouse", 1, 9, "house")}


def plain_runs(words, min_length=6, min_repeats=4):
    found, n = [], len(words)
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            smallest = end > i and not any(all(words[i + k] == words[i + k + p] for k in range(length - p)) for p in range(1, q))
            if smallest and length >= max(min_length, min_repeats * q):
                found.append((i, length, q))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    while len(words) < rng.randint(0, 90):
        unit = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 6) + [7]
        words += unit * rng.randint(1, 8)
    return words


def test_runs_as_by_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        words = repetitive(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words), words


def test_transform_is_exact():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, periodic_runs.PRIME, (2, 3, 16)).astype(object)
    product = periodic_runs.transform(a.astype(np.uint64)) * periodic_runs.transform(b.astype(np.uint64)) % np.uint64(periodic_runs.PRIME)
    expected = [[sum(x[i] * y[(k - i) % 16] for i in range(16)) % periodic_runs.PRIME for k in range(16)] for x, y in zip(a, b)]
    assert periodic_runs.inverse_transform(product).tolist() == expected


def test_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{w}" for w in repetitive(rng)) for _ in range(30)]
    texts += [None, "", " \n ", "no run here", "a\tb  a b a\nb a b", "so " * 200_000, texts[0]]
    docs = spark.createDataFrame([(i % 35, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = periodic_runs.collapse_runs(docs).collect()
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeats = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((i % 35, runs, best, " ".join(w for k, w in enumerate(words) if k not in repeats)))
    key = lambda r: (r[0], r[3])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in rows), key=key) == sorted(expected, key=key)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
