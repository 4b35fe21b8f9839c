"""Find benchmark questions in documents, also with other numbers, names or
units, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import let, stored, with_key

UNITS = ("mm|cm|m|km|in|ft|yd|mi|mg|g|kg|lb|oz|ml|l|gal|s|sec|min|h|hr|hours?|minutes?|seconds?|days?|weeks?|months?|years?|"
         "dollars?|euros?|cents?|usd|eur|percent|mph|kmh|meters?|metres?|miles?|feet|inches|grams?|litres?|liters?")
NAME, UNIT, NUMBER, POINT = "\x01", "\x02", "0", "\x03"  # POINT stands for the separators within a number
#: How a text is read: names as placeholders, names as plain words, or every word and value as it is.
NAMED, PLAIN, EXACT = 0, 1, 2


def _marked(text: Column) -> Column:
    """The text in lower case; names (capitalised within a sentence) and units
    (after a number) carry a mark in front. A run of names becomes one token,
    and so does a number with its separators."""
    text = F.regexp_replace(F.translate(text, NAME + UNIT + POINT, "   "), r"[.,:/](?<=\d.)(?=\d)", POINT)
    text = F.regexp_replace(text, rf"(\d ?)(?=(?i:{UNITS})\b)", f"$1 {UNIT}")
    text = F.regexp_replace(text, r" (?<=[\p{Ll}\d,;] )(?=\p{Lu}\p{Ll})", f" {NAME}")
    return F.lower(F.regexp_replace(text, rf" {NAME}(?<={NAME}\p{{L}}{{1,40}} {NAME})", NAME))


def _tokens(marked: Column) -> Column:
    return F.filter(F.split(marked, r"[^\p{L}\p{N}\x01-\x03]+"), lambda t: t != "")


def _plain_tokens(marked: Column) -> Column:
    """The tokens with names as plain words, as in a copy in other letter case."""
    return _tokens(F.translate(marked, NAME, " "))


def _is_slot(token: Column) -> Column:
    return token < ":"  # marks and digits sort before it, letters after it


def _placeholder(token: Column) -> Column:
    return (F.when(~_is_slot(token), token).when(token.startswith(NAME), NAME)
            .when(token.startswith(UNIT), UNIT).otherwise(NUMBER))


def _window_hashes(tokens: Column, window: int | Column, reading: int) -> Column:
    """A hash of each run of ``window`` tokens with the slots' values left out, unless the reading is exact."""
    def hashes(canonical: Column) -> Column:
        count = F.size(canonical) - window + 1
        return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                                             lambda i: F.xxhash64(F.lit(reading), F.slice(canonical, i, window))))
    return let(tokens if reading == EXACT else F.transform(tokens, _placeholder), hashes)


def _item_windows(text: Column, window: int, min_tokens: int) -> Column:
    """The windows by which an item is found. An item without one that tells is
    found by all its tokens and values, in windows as long as it allows.
    """
    def windows(words: Column, size: Column, reading: int) -> Column:
        hashes = F.coalesce(_window_hashes(words, size, reading), F.array().cast("array<bigint>"))
        found = F.transform(hashes, lambda h, at: F.struct(
            F.lit(reading).alias("reading"), size.alias("size"), at.alias("item_at"), h.alias("hash"), F.slice(words, at + 1, size).alias("item_words")))
        if reading != EXACT:
            found = F.filter(found, lambda w: F.size(F.filter(w["item_words"], _is_slot)) * 2 <= window)
        return let(found, lambda f: F.transform(f, lambda w: F.struct(w.alias("w"), F.size(f).alias("item_windows"))))

    def either(marked: Column) -> Column:
        telling = F.concat(windows(_tokens(marked), F.lit(window), NAMED), windows(_plain_tokens(marked), F.lit(window), PLAIN))
        whole = let(_plain_tokens(marked), lambda t: F.when(F.size(t) >= min_tokens, windows(t, F.least(F.size(t), F.lit(window)), EXACT)))
        return let(telling, lambda t: F.when(F.size(t) > 0, t).otherwise(whole))
    return let(_marked(text), either)


def _readings(text: Column, window: int, exact: list[int]) -> Column:
    """A document's tokens and window hashes in each reading; ``exact`` has the
    window lengths of the exact one."""
    def read(tokens: Column, size: int, reading: int) -> Column:
        return let(tokens, lambda t: F.struct(t.alias("words"), _window_hashes(t, size, reading).alias("hashes")))
    return let(_marked(text), lambda marked: F.array(
        read(_tokens(marked), window, NAMED), read(_plain_tokens(marked), window, PLAIN),
        *[read(_plain_tokens(marked), size, EXACT) for size in exact]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", window: int = 8,
               min_coverage: float = 0.5, windows_per_pass: int = 1_000_000, min_tokens: int = 3) -> DataFrame:
    """Pairs of a document and a benchmark item whose template it contains.

    Numbers, names and units become typed placeholders on both sides; windows
    of ``window`` tokens are joined by hash. Both sides are also read with names
    as plain words, which finds copies in other letter case. A pair counts where the document
    has at least ``min_coverage`` of the item's windows at one alignment, and
    where each slot value of the item stands for one value of the document. For
    names and units this holds the other way round, too; two numbers of the
    item may have become the same one.

    The benchmark side is broadcast at most ``windows_per_pass`` windows (some
    40 MB) at a time, in as many passes as it takes. Null and empty texts match
    nothing. Windows with fewer words than placeholders can't be told from
    chance. An item that has no others, or is shorter than a window, is found
    where all its words and values follow each other. One or two words alone
    (fewer than ``min_tokens``) are no question and match nothing. Equal items
    are all reported.

    Returns _doc, _text (the key of ``with_key``), doc_id, item_id, coverage,
    slots (how many distinct slot values were compared).
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.explode(_item_windows(F.col(item_text_col), window, min_tokens)).alias("x"))
    items = stored(items.select("item_id", "x.w.*", "x.item_windows"), "benchmark-windows")
    exact = [r["size"] for r in items.where(F.col("reading") == EXACT).select("size").distinct().collect()]  # at most ``window`` lengths
    passes = -(-items.count() // windows_per_pass) or 1

    keyed = with_key(docs, id_col, text_col).select(
        "_doc", "_text", F.col(f"_row.{id_col}").alias("doc_id"), F.explode(_readings(F.col(f"_row.{text_col}"), window, exact)).alias("x"))
    windows = keyed.select("_doc", "_text", "doc_id", "x.words", F.posexplode("x.hashes").alias("at", "hash"))
    found = None
    for k in range(passes):
        part = F.broadcast(items.where(F.pmod("hash", F.lit(passes)) == k))
        pairs = F.arrays_zip("item_words", F.slice("words", F.col("at") + 1, F.col("size")).alias("doc_words"))
        slots = F.filter(pairs, lambda p: _is_slot(p["item_words"]))
        hits = windows.join(part, "hash").select(
            "_doc", "_text", "doc_id", "item_id", "item_windows", "reading", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
            F.transform(slots, lambda p: F.struct(p["item_words"].alias("item"), p["doc_words"].alias("doc"))).alias("slots"))
        found = hits if found is None else found.unionByName(hits)
    aligned = found.groupBy("_doc", "_text", "doc_id", "item_id", "item_windows", "reading", "shift").agg(
        F.count_distinct("item_at").alias("covered"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    values = lambda slots, side: F.size(F.array_distinct(F.transform(slots, lambda p: p[side])))
    renamed = F.filter("slots", lambda p: p["item"].startswith(NAME) | p["item"].startswith(UNIT))
    consistent = aligned.where((values("slots", "item") == F.size("slots")) & (values(renamed, "doc") == F.size(renamed)))
    return (consistent.where(F.col("covered") >= F.when(F.col("reading") == EXACT, 1).otherwise(min_coverage) * F.col("item_windows"))
            .groupBy("_doc", "_text", "doc_id", "item_id")
            .agg(F.max(F.col("covered") / F.col("item_windows")).alias("coverage"), F.max(F.size("slots")).alias("slots")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The documents, columns as they were, that contain no benchmark item."""
    leaking = stored(find_leaks(docs, benchmark, id_col, text_col, **rules).select("_doc", "_text").distinct(), "leaking-documents")
    return with_key(docs, id_col, text_col).join(leaking, ["_doc", "_text"], "left_anti").select("_row.*")
