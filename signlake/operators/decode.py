"""Decoding per-frame class probabilities: argmax, top-k, stable vote,
stable changes, gated-letter transitions and model routing.

Probabilities arrive as ``array<float>`` with the label vocabulary named in
``vocab``; indices are decoded through the (broadcast) label lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signlake.operators.frames import (
    CHUNK_FRAMES, FRAME, SESSION, chunk_window, distinct_frames, lookback_chunks, norm_key,
)

# Default models selectable live, in key order ('1' selects the first).
MODELS = ("source_kaggle", "raw", "kinematic", "angles_only")


def argmax_columns(probs: str = "probs"):
    """(pred_idx, conf): first position of the largest probability (lowest
    index on ties) and that probability; a null list gives (null, 0.0)."""
    p = F.col(probs)
    pos = F.array_position(p, F.array_max(p)).cast("int")
    pred_idx = F.when(p.isNotNull() & (pos > 0), (pos - 1).cast("int"))
    conf = F.when(pred_idx.isNotNull(), F.element_at(p, pos).cast("double")).otherwise(F.lit(0.0))
    return pred_idx, conf


def decode_predictions(frames: DataFrame, lookup: DataFrame, threshold: float = 0.90,
                       keep: list[str] | None = None) -> DataFrame:
    """Frames with ``probs`` and ``vocab`` -> pred_idx, letter, conf,
    gated_letter (letter when conf >= threshold). ``keep`` columns pass through."""
    keep = keep if keep is not None else [SESSION, FRAME]
    pred_idx, conf = argmax_columns()
    scored = frames.select(*keep, "vocab", pred_idx.alias("pred_idx"), conf.alias("conf"))
    joined = scored.join(lookup, (scored["vocab"] == lookup["vocab"]) & (scored["pred_idx"] == lookup["label_idx"]),
                         "left")
    letter = lookup["label"]
    gated = F.when(scored["conf"] >= F.lit(threshold), letter)
    return joined.select(*[scored[c] for c in keep], scored["pred_idx"], letter.alias("letter"),
                         scored["conf"], gated.alias("gated_letter"))


def top_k_predictions(frames: DataFrame, lookup: DataFrame, k: int = 3) -> DataFrame:
    """The k most likely classes per frame with a hand, higher probability
    first and lower index first among equals; unmapped indices are dropped
    after the cut, keeping their rank."""
    ranked = F.slice(F.array_sort(F.transform("probs", lambda p, i: F.struct((-p).alias("neg"), i.alias("idx")))),
                     1, k)
    top = frames.where(F.col("probs").isNotNull()).select(SESSION, FRAME, "vocab", F.posexplode(ranked).alias("pos", "t"))
    top = top.select(SESSION, FRAME, "vocab", (F.col("pos") + 1).alias("rank"),
                     F.col("t.idx").alias("idx"), (-F.col("t.neg")).cast("double").alias("prob"))
    joined = top.join(lookup, (top["vocab"] == lookup["vocab"]) & (top["idx"] == lookup["label_idx"]), "inner")
    return joined.select(top[SESSION], top[FRAME], top["rank"].cast("int").alias("rank"), lookup["label"], top["prob"])


def with_buffer(decoded: DataFrame, buffer: int = 5, partition: list[str] | None = None,
                chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Adds ``_buf``, the letters ``l`` and confidences ``c`` of the last ``buffer`` frames.

    Buffers are filled per frame-number chunk with the previous ``buffer - 1``
    frames copied in, so a long session does not end up in one task."""
    part = partition or [SESSION]
    w = chunk_window(part).rowsBetween(-(buffer - 1), 0)
    buf = F.collect_list(F.struct(F.col("letter").alias("l"), F.col("conf").alias("c"))).over(w)
    chunks = lookback_chunks(decoded, buffer - 1, part, chunk_frames=chunk_frames)
    return chunks.select("*", buf.alias("_buf")).where(~F.col("_halo")).drop("_chunk", "_halo")


def majority(buffered: DataFrame, min_votes: int = 3, share: float = 0.6) -> DataFrame:
    """Turn ``_buf`` into buffer_len, top_votes and, where the top count reaches
    max(min_votes, share * len), the letter ``agreed`` with its mean confidence ``agreed_conf``.

    Nulls take a slot but cannot win."""
    keep = [c for c in buffered.columns if c != "_buf"]
    counts = F.transform("_buf", lambda e: F.when(e["l"].isNull(), F.lit(0)).otherwise(
        F.size(F.filter("_buf", lambda x: x["l"] == e["l"]))))
    with_counts = buffered.select("*", counts.alias("_cnt"))
    top = F.array_max("_cnt")
    winner = F.element_at("_buf", F.array_position("_cnt", top).cast("int"))["l"]
    voted = with_counts.select("*", F.size("_buf").alias("buffer_len"), top.alias("top_votes"), winner.alias("_win"))
    win_conf = F.aggregate(F.filter("_buf", lambda x: x["l"] == F.col("_win")), F.lit(0.0),
                           lambda acc, x: acc + x["c"])
    enough = F.col("top_votes") >= F.greatest(F.lit(float(min_votes)), F.lit(share) * F.col("buffer_len"))
    return voted.select(*keep, F.col("buffer_len").cast("int").alias("buffer_len"),
                        F.col("top_votes").cast("int").alias("top_votes"), F.when(enough, F.col("_win")).alias("agreed"),
                        F.when(enough, F.try_divide(win_conf, F.col("top_votes"))).alias("agreed_conf"))


def stable_vote(decoded: DataFrame, buffer: int = 5, min_votes: int = 3, share: float = 0.6,
                min_conf: float = 0.85, partition: list[str] | None = None,
                chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Adds ``stable_letter``: the majority letter of the last ``buffer`` frames
    where its mean confidence reaches ``min_conf`` (see ``majority``)."""
    voted = majority(with_buffer(decoded, buffer, partition, chunk_frames), min_votes, share)
    return voted.select(*decoded.columns, "buffer_len", "top_votes",
                        F.when(F.col("agreed_conf") >= F.lit(min_conf), F.col("agreed")).alias("stable_letter"))


def stable_changes(voted: DataFrame, letter: str = "stable_letter", chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Frames whose stable letter differs from the session's last stable one."""
    s = lookback_chunks(voted.where(F.col(letter).isNotNull()), 1, chunk_frames=chunk_frames)
    prev = F.lag(letter).over(chunk_window())
    return s.select("*", prev.alias("_prev")).where(
        ~F.col("_halo") & (F.col("_prev").isNull() | (F.col("_prev") != F.col(letter)))).drop(
        "_prev", "_chunk", "_halo")


def letter_transitions(decoded: DataFrame, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Changes of the gated letter between consecutive frames with a hand,
    including changes to no letter (null)."""
    s = lookback_chunks(decoded.where(F.col("has_hand")).select(SESSION, FRAME, "gated_letter"), 1,
                        chunk_frames=chunk_frames)
    s = s.select("*", F.lag("gated_letter").over(chunk_window()).alias("_prev"))
    return s.where(~F.col("_halo") & ~F.col("gated_letter").eqNullSafe(F.col("_prev"))).select(
        SESSION, FRAME, F.col("gated_letter").alias("letter"))


def route_active_model(frames: DataFrame, initial: str = "kinematic",
                       available: tuple[str, ...] = MODELS, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Active model per frame from model-switch keys ('1'.. select the
    available models in order) taking effect after their frame; ``segment``
    counts real switches so far.

    Work runs per frame-number chunk: the last choice before a chunk and the
    switches before it come from a running pass over each session's (small)
    chunk list, and the previous frame's model from a one-frame look-back."""
    k = norm_key()
    choice = None
    for i, name in enumerate(MODELS):
        if name in available:
            cond = k == F.lit(str(i + 1))
            choice = F.when(cond, F.lit(name)) if choice is None else choice.when(cond, F.lit(name))
    choice = choice if choice is not None else F.lit(None).cast("string")
    cols = frames.columns
    base = frames.select("*", choice.alias("_choice"),
                         F.floor(F.col(FRAME) / F.lit(chunk_frames)).cast("long").alias("_chunk")).repartition(
        SESSION, "_chunk")
    by_chunk = Window.partitionBy(SESSION).orderBy("_chunk")
    last_choice = base.groupBy(SESSION, "_chunk").agg(
        F.max_by("_choice", F.when(F.col("_choice").isNotNull(), F.col(FRAME))).alias("_last"))
    carry = last_choice.select(SESSION, "_chunk", F.last("_last", ignorenulls=True).over(
        by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    w = chunk_window()
    inner = F.last("_choice", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    modelled = base.join(carry, [SESSION, "_chunk"]).select(
        *cols, F.coalesce(inner, F.col("_carry"), F.lit(initial)).alias("model"))
    looked = lookback_chunks(modelled, 1, chunk_frames=chunk_frames)
    switched = looked.select(*cols, "model", "_chunk", (F.col("model") != F.coalesce(
        F.lag("model").over(w), F.lit(initial))).cast("int").alias("_sw"), "_halo").where(~F.col("_halo"))
    before = switched.groupBy(SESSION, "_chunk").agg(F.sum("_sw").alias("_n")).select(
        SESSION, "_chunk", F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).alias("_before"))
    running = F.sum("_sw").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return switched.join(before, [SESSION, "_chunk"]).select(
        *cols, "model", (F.col("_before") + running).cast("int").alias("segment"))


def decoded_session_frames(scored: DataFrame, lookup: DataFrame, threshold: float = 0.90,
                           extra: list[str] | None = None) -> DataFrame:
    """Distinct scored frames, decoded, with ``has_hand`` and any ``extra``
    columns kept. Copies collapse on (session, frame), which spreads evenly
    even when one session holds most frames."""
    keep = [SESSION, FRAME] + (extra or [])
    frames = distinct_frames(scored).select(*keep, "vocab", "probs")
    dec = decode_predictions(frames, lookup, threshold, keep=keep + ["probs"])
    return dec.withColumn("has_hand", F.col("probs").isNotNull()).drop("probs")
