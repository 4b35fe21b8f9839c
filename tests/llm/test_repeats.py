"""Removal of repeated byte strings against a plain version, on made-up texts."""

import random

import numpy as np
import pytest

from signlake.llm import line_templates, repeats


def plain(rows, length):
    """(id, bytes, removed bytes, kept bytes) of every row, by listing all strings."""
    strings = [(i, text, at, data[at:at + length]) for i, text in rows for data in [(text or "").encode()] for at in range(len(data) - length + 1)]
    first_id, first_start = {}, {}
    for i, text, at, string in strings:
        first_id[string] = min(i, first_id.get(string, i))
        first_start[string, i, text] = min(at, first_start.get((string, i, text), at))
    result = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if first_id[string] < i or first_start[string, i, text] < at:
                gone[at:at + length] = b"\1" * length
        result.append((i, len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g)))
    return sorted(result)


@pytest.mark.parametrize("length, most, block", [(100, 50_000, 1 << 20), (30, 40, 1 << 20), (41, 7, 500)])
def test_repeats_are_removed(spark, monkeypatch, length, most, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    rng = random.Random(length)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 300))) for _ in range(30)]

    def text():
        return "".join(rng.choice(passages)[rng.randint(0, 20):] if rng.random() < 0.6 else
                       "".join(rng.choice("ab ") for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(0, 12)))

    rows = [(i, text()) for i in range(60)]
    # Empty and null texts, texts that repeat themselves, a repeated row, a repeated id and a copy.
    rows += [(100, None), (101, ""), (102, "a" * 3000), (103, "ab" * 900), (5, rows[5][1]), (7, rows[6][1]), (104, rows[3][1])]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, start int, spans string")
    found = repeats.remove_repeats(docs, length, most=most).collect()
    assert sorted((r.doc_id, r.n_bytes, sum(s.length for s in r.removed), bytes(r.kept)) for r in found) == plain(rows, length)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order():
    data = np.frombuffer(bytes(random.Random(1).choices(b"ab", k=300)), np.uint8)
    ranks = repeats.suffix_ranks(data, 20)[:281]
    strings = [data[i:i + 20].tobytes() for i in range(281)]
    assert [strings[i] for i in np.argsort(ranks, kind="stable")] == sorted(strings)
    assert len(set(ranks.tolist())) == len(set(strings))


def test_many_lines_do_not_carry_their_text(spark):
    text = lambda kind: "\n".join(f"{kind} line {i} says that the {kind} walks home in {i % 7} hours" for i in range(30_000))
    docs = spark.createDataFrame([(1, text("river")), (2, text("river")), (3, text("stone"))], "doc_id long, text string")
    assert {(r.doc_id, len(r.text) > 0) for r in line_templates.drop_recurring_lines(docs).collect()} == {(1, True), (2, False), (3, True)}
