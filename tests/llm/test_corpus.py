"""The corpus operators on small made-up rows, against brute force, round trips and known answers."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from signlake.llm import (components, decontaminate, exact_dedup, language, line_templates, quality, queries,
                          segmentations, sharding, simhash, token_counts, unigram, warc)
from signlake.llm.common import Numbering, number_words

# Odd rows, made up for these tests: nulls, empty and repeated texts, a long text without a space, repeated ids.
ODD = [(1, None), (2, ""), (3, "Same text here"), (4, "same TEXT here"), (4, "same TEXT here"), (None, "same text here"),
       (5, "ÄB"), (6, "äB"), (7, "x" * 50_000), (8, "  two  spaces \n\n lines "), (9, "\x00\x01 €𝄞 ▁")]
WORDS = ["river", "stone", "lamp", "green", "walks", "under", "seven", "bright", "cloud", "paper", "house", "often", "quiet", "market"]


def table(spark, rows, schema="doc_id long, text string"):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame(rows, schema).selectExpr("*", "1 AS kept", "'x' AS _doc", "2 AS row", "3 AS print", "4 AS hash", "5 AS words")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return unigram.load_vocabulary(vocabulary_path)


def test_exact_copies(spark):
    rows = exact_dedup.mark_copies(table(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    lower = lambda t: (t or "").translate({65 + i: 97 + i for i in range(26)})
    groups = {}
    for i, t in ODD:
        groups.setdefault(hashlib.sha256(lower(t).encode()).hexdigest(), []).append(i)
    for r in rows:
        same = groups[r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == max(i for i in same if i is not None)
    for digest in groups:
        assert sum(r.kept for r in rows if r.text_sha256 == digest) == 1
    assert exact_dedup.mark_copies(table(spark, [])).count() == 0


def test_minimax_partition():
    def brute(sizes, shards):
        best = sum(sizes)
        for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1):
            edges = [0, *cuts, len(sizes)]
            best = min(best, max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])))
        return best
    rng = random.Random(1)
    for _ in range(60):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        edges = [0, *sharding.minimax_partition(np.array(sizes), shards), len(sizes)]
        assert len(edges) <= shards + 1
        assert max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])) == brute(sizes, shards)


def test_shards(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(1, 40))) for i in range(100, 500)] + [(1000 + i, "hot copy " * 40) for i in range(200)] + ODD
    placed = sharding.assign_shards(table(spark, rows), 8).collect()
    assert len(placed) == len(rows)
    shards = {}
    for r in placed:
        shards.setdefault(r.shard, []).append(r)
    assert set(shards) <= set(range(8))
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    assert len({r.shard for r in placed if r.doc_id and r.doc_id >= 1000}) == 1
    assert {r["size"] for r in placed if r.doc_id in (1, 2)} == {16}
    assert sharding.assign_shards(table(spark, []), 8).count() == 0


def test_recurring_lines(spark):
    own = [prose(random.Random(i), 12) for i in range(6)]
    notice = "All our visitors like {} have read this page {} times since the spring"
    long = prose(random.Random(99), 60)
    docs = [(i, "\n".join([own[i], notice.format(("Ann", "Ben", "Cy")[i % 3], 10 * i), long if i in (2, 4) else "short line"])) for i in range(6)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, docs + [(10, None), (11, "")])).collect()}
    assert got[0] == docs[0][1] and got[10] is None and got[11] == ""
    for i in range(1, 6):
        assert own[i] in got[i] and "visitors" not in got[i]
    assert long in got[2] and long not in got[4]
    kept = line_templates.drop_recurring_lines(table(spark, ODD))
    assert kept.count() == len(ODD) and kept.columns == table(spark, ODD).columns


def test_short_lines_must_agree_in_most_words(spark):
    lines = ["the old mill stands empty", "the old mill burned down", "we met her at the harbour", "we met her at a concert",
             "you may call us at any hour 24", "you may call us at any hour 7"]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, list(enumerate(lines)))).collect()}
    assert got == dict(enumerate(lines[:5])) | {5: ""}


def test_a_leaf_holds_several_templates(spark):
    notices = ["All our visitors like {} have read this page many times since the spring",
               "All our visitors may ask {} for a printed copy at the front desk"]
    names = ["Ann", "Ben", "Cy", "Dee"]
    docs = [(i, notices[i % 2].format(names[i // 2])) for i in range(8)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, docs)).collect()}
    assert got == {i: text if i < 2 else "" for i, text in docs}


def test_passages_within_lines(spark):
    passage = " ".join(prose(random.Random(50 + i), 6).capitalize() + "." for i in range(4))
    around = [prose(random.Random(60 + i), 15) for i in range(6)]
    docs = [(i, f"{around[2 * i]}. {passage} Thank you. {around[2 * i + 1]}") for i in range(2)] + [(2, f"{around[4]}. Thank you. {around[5]}")]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, docs)).collect()}
    assert got[0] == docs[0][1] and got[2] == docs[2][1]
    assert got[1].startswith(around[2]) and got[1].endswith(around[3])
    assert not any(sentence in got[1] for sentence in passage.split(". ")[:2])


def test_passages_start_at_every_sentence(spark):
    def passages(line, least):
        line, found = re.sub(r"\d+", "0", line), []
        starts = [m.start() for m in re.finditer(r"(?:(?<=^)|(?<=[.!?] )|(?<=[。！？]))(?=.)", line)]
        for start in starts:
            ends = (m.end() for m in re.finditer(r"[.!?](?= )|[。！？]|.$", line) if m.end() >= start + least)
            found.append(line[start:next(ends, start)])
        return [text for text in found if text]

    # Made up: short and long sentences, numbers, both kinds of stops, spaces and stops at the end.
    lines = ["One two. Three 44 five! Six?? No. And 3.5 more to come", "。。短い。文 is 12 long！ 次？ end. ", "No stop at all in this line", "Ends here. Then. ",
             "a. b. c. d. e. f. g. h.", "short"]
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    for least in (6, 11, 17):
        got = {r.n: [text.replace("\n", "") for text in r.x if text] for r in rows.select("n", line_templates._passages(F.col("line"), least).alias("x")).collect()}
        assert got == {n: passages(line, least) for n, line in enumerate(lines)}


def test_leaks(spark):
    items = [(1, "Anna sold 12 apples to Boris and 5 apples to Clara before she walked 3 km home with Boris"),
             (2, "the quick turtle never reached the other side of the wide old river because it slept"), (3, None), (4, "too short")]
    pad = prose(random.Random(5), 30)
    docs = [(1, f"{pad}. then Dora sold 40 apples to Emil and 7 apples to Frida before she walked 9 km home with Emil {pad}"),
            (2, f"{pad}. then Dora sold 40 apples to Emil and 7 apples to Frida before she walked 9 km home with Gustav {pad}"),
            (3, pad), (4, f"{pad} {items[1][1].upper()} {pad}"), (5, None), (6, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(table(spark, docs), bench)
    # Document 2 names two people where the item names one.
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (4, 2)}
    in_passes = decontaminate.find_leaks(table(spark, docs), bench, windows_per_pass=5)
    assert sorted(map(tuple, in_passes.collect())) == sorted(map(tuple, found.collect()))
    left = decontaminate.drop_leaks(table(spark, docs + ODD[4:]), bench)
    assert left.count() == 4 + len(ODD[4:]) and left.columns == table(spark, docs).columns


def leaks(spark, docs, items):
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, list(enumerate(docs))), bench).collect()}


def test_leaks_in_other_letter_case(spark):
    item = "When did Anna meet her friend Boris near the old mill before they walked with Clara Maria to the house of Emil"
    docs = [f"so {text} and more" for text in (item.lower(), item.upper(), item.title())]
    assert leaks(spark, docs, [item]) == {(0, 0), (1, 0), (2, 0)}


def test_leaks_with_other_values(spark):
    item = ("the baker sold 12 loaves in the morning and 5 loaves at noon to Anna who then carried 3 litres of milk "
            "home and asked how many loaves were left for the evening")
    docs = [item.replace("12", "8").replace("5 ", "8 "), item.replace("3 litres", "2.5 litres").replace("12", "1,200"),
            item.replace("Anna", "Dora Maria Lind")]
    assert leaks(spark, docs, [item]) == {(0, 0), (1, 0), (2, 0)}


def test_leaks_of_short_items(spark):
    items = ["Who wrote the novel Pride and Prejudice?", "What is 12 + 30?", "1 2 3 4 5 add 6 7 8 9", "river"]
    docs = ["Quiz: who wrote the novel Pride and Prejudice? Then go on", "so what is 12 + 30? Think", "what is 12 + 31?",
            "so 1 2 3 4 5 add 6 7 8 9", "so 1 2 3 4 5 add 6 7 8 8", "the river"]
    assert leaks(spark, docs, items) == {(0, 0), (1, 1), (3, 2)}


def brute_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def test_near_duplicate_groups(spark):
    rng, docs = random.Random(3), list(ODD)
    for base in range(12):
        words = prose(rng, 300).split()
        for k in range(6):
            changed = list(words)
            for _ in range(k % 3):
                changed[rng.randrange(300)] = "changed%d" % k
            docs.append((100 * base + 50 + k, " ".join(changed)))
    docs += [(5000 + i, prose(rng, 700)) for i in range(3)]
    prints = [brute_fingerprint(t) for _, t in docs]
    assert prints == [simhash.fingerprint(t) for _, t in docs]
    group = list(range(len(docs)))
    for a, b in itertools.combinations(range(len(docs)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g and docs[i][0] is not None) for g in set(group)}
    want = sorted((i, least[g]) for (i, _), g in zip(docs, group) if i is not None)
    for longest in (20_000, 2):  # runs of over two fingerprints go to longer keys
        got = simhash.near_duplicate_groups(table(spark, docs), longest_run=longest).collect()
        assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id is not None) == want
    left = simhash.drop_near_duplicates(table(spark, docs))
    assert left.count() == len(set(group)) and left.columns == table(spark, docs).columns


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 90), (90, 95), (200, 200)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 90, 95: 90, 90: 90}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_web_archive(spark):
    body = "<p>" + "copied page " * 200
    rows = [(i, f"http://a.example/{i}", body) for i in (3, 9, 5)] + [(20, "http://b.example/ü x", "tiny"), (21, None, "tiny"), (22, "u", None)]
    rows += [(100 + i, "u", f"<html>{prose(random.Random(i), 80)}</html>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 9) if i in (3, 5) else ("response", None))
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def unigram_model(path):
    """The SentencePiece library's own unigram model with the same pieces, scored by rank."""
    def number(n):
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    field = lambda k, data: number(k << 3 | 2) + number(len(data)) + data
    model, out = sentencepiece.SentencePieceProcessor(model_file=path), b""
    for i in range(len(model)):
        kind = 2 if model.is_unknown(i) else 3 if model.is_control(i) else 6 if model.is_byte(i) else 1
        score = np.float32(-np.log(2 - model.get_score(i))).tobytes() if kind == 1 else bytes(4)
        out += field(1, field(1, model.id_to_piece(i).encode()) + b"\x15" + score + b"\x18" + bytes([kind]))
    # Unigram with byte pieces; text as it is but for a space in front.
    trainer = b"\x18\x01" + number(35 << 3) + b"\x01"
    normalizer = field(1, b"identity") + b"\x18\x01\x20\x00\x28\x01"
    return sentencepiece.SentencePieceProcessor(model_proto=out + field(2, trainer) + field(3, normalizer))


def test_token_counts_equal_the_library(spark, vocabulary_path):
    library = unigram_model(vocabulary_path)
    rng = random.Random(4)
    texts = [prose(rng, 50), "The and attion to thanedble the, anea.\nEriner!!", "ciónqueta  ñasque ", " ", "日本語 text 😀😀", "a" * 300]
    texts += ["".join(rng.choice("etaoin shrdlu,.É") for _ in range(200)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")]
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(table(spark, rows), vocabulary_path).collect()}
    assert got == {i: len(library.encode(t)) for i, t in enumerate(texts)} | {900: 0, 901: 0}


def test_sampled_segmentations(spark, vocabulary, vocabulary_path):
    rows = segmentations.encode_samples(table(spark, ODD), vocabulary_path, samples=3).collect()
    assert all(r.decodes for r in rows if r.doc_id != 9)
    for i, t in ODD:
        if i not in (4, None):
            mine = [tuple(r.token_ids) for r in rows if r.doc_id == i]
            assert len(set(mine)) == len(mine) == (1 if not t else 2 if i in (5, 6) else 3)
    again = segmentations.encode_samples(table(spark, ODD).repartition(3), vocabulary_path, samples=3).collect()
    assert sorted(r.token_ids for r in rows) == sorted(r.token_ids for r in again)


def test_a_task_that_forgets_words_draws_the_same_samples(spark, vocabulary_path):
    drawn = lambda **sizes: sorted((r.doc_id or -1, r.sample, r.token_ids) for r in segmentations.encode_samples(table(spark, ODD), vocabulary_path, **sizes).collect())
    assert drawn(block_chars=10, most_words=1) == drawn()


def test_samples_follow_the_distribution(vocabulary):
    sampler, n = segmentations.Sampler(vocabulary), 20_000
    numbers, counts = sampler.number(["then it"] * n)
    seeds = np.random.default_rng(1).integers(0, 1 << 64, n, dtype=np.uint64)
    paths, _ = segmentations.sample_segmentations(sampler, numbers, counts, seeds, 2)
    drawn, chance = [], {}
    for path in paths:
        ids = segmentations.piece_ids(sampler, path)[0]
        drawn.append([tuple(x) for x in np.split(ids, np.cumsum(np.diff(path.first))[:-1])])
        chance |= dict(zip(drawn[-1], np.exp(path.log_prob).tolist()))
    assert all(a != b for a, b in zip(*drawn)) and sum(chance.values()) == pytest.approx(1, abs=0.01)
    for x, p in chance.items():
        second = sum(q * p / (1 - q) for y, q in chance.items() if y != x)
        assert drawn[0].count(x) / n == pytest.approx(p, abs=0.015)
        assert drawn[1].count(x) / n == pytest.approx(second, abs=0.015)


def test_network_gradients():
    model = language.ByteGru.new(["a", "b", "c"], hidden=3, kind=np.float64)
    text, there = language._padded([b"ab", b"xyzab", b"q"])
    label = np.array([0, 2, 1])
    _, slopes = model.gradients(text, there, label)
    for name, at in (("fx", (97, 4)), ("fh", (1, 7)), ("bh", (2, 2)), ("bc", (1,)), ("bo", (0, 1)), ("bx", (98, 8)), ("bias", (2,))):
        values = []
        for shift in (1e-5, -2e-5):
            model.weights[name][at] += shift
            values.append(model.gradients(text, there, label)[0])
        model.weights[name][at] += 1e-5
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(slopes[name][at], abs=1e-6)


def test_languages_held_out(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    held = [r for r in queries.languages(spark, small_dir).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97
    model = language.ByteGru.new(["de", "en"])
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(table(spark, ODD + [(50, "12 + 34")]), model).collect()}
    assert odd[1] == odd[2] == odd[50] == "und" and odd[3] in ("de", "en")


def test_quality_held_out(spark, small_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, small_dir).collect()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([labels[r.doc_id] == r.predicted for r in held]) > 0.95 and all(0 <= r.score <= 1 for r in rows)
    docs = table(spark, ODD)
    model = quality.train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_pipeline_keeps_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    (_, good), (_, lines) = corpus_pipeline.STAGES[:2]
    kept = good(spark, docs, small_dir)
    assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() < docs.count()
    assert lines(spark, kept, small_dir).columns == docs.columns


def test_automaton_finds_every_piece(vocabulary):
    pieces = {p: i for i, p in enumerate(vocabulary.pieces) if p}
    longest, rng = max(map(len, pieces)), random.Random(8)
    text = "▁the\0" + "".join(rng.choice(["ation", "e", " ", "▁", "\0", "ж", "日", "😀", "in", "th", "ing", "    "]) for _ in range(3000))
    ends, found = unigram.Automaton(vocabulary)(text)
    expected = [(end, pieces[text[start:end]]) for end in range(1, len(text) + 1)
                for start in range(max(0, end - longest), end) if text[start:end] in pieces]
    assert sorted(zip(ends.tolist(), found.tolist())) == sorted(expected)
    assert [len(x) for x in unigram.Automaton(vocabulary)("")] == [0, 0]


def test_rare_and_unspaced_languages_are_learnt(spark):
    rng = random.Random(8)
    text = lambda letters: "1234567890" * 7 + "".join(rng.choice(letters) for _ in range(800))
    rows = [(i, text("абвгдежз" if i % 200 else "αβγδεζηθ"), "ru" if i % 200 else "el") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs, documents=20)
    assert model.languages == ["el", "ru"]
    found = language.predict_languages(docs.where("doc_id % 200 < 3"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in rows if i % 200 < 3}
