"""Ordered per-key folds for true recurrences (state machines that no window
function can express): letter confirmation with text editing, landmark
smoothing and learning-rate schedules.

``keyed_fold`` shuffles once by key, sorts each partition by (key, order)
and streams the sorted rows through ``mapInPandas``. State lives only for the
key being processed, and rows arrive in Arrow batches, so memory stays
bounded even when one key holds a large share of all rows. Repeated
(key, order) rows, which are copies, are folded once.

Each recurrence is a small class with ``start(key)``, ``step(state, row)``
and ``finish(state)``; the same classes drive the streaming versions.
"""

from __future__ import annotations

import math
from collections import namedtuple
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signlake.operators.frames import CHUNK_FRAMES

Frame = namedtuple("Frame", ["frame_no", "gated_letter", "has_hand", "key"])


def keyed_fold(df: DataFrame, keys: list[str], order: str, folder, schema: T.StructType | str) -> DataFrame:
    """Run ``folder`` over each key's rows in ``order`` order."""
    cols = keys + [order] + [c for c in df.columns if c not in keys and c != order]
    part = df.select(*cols).repartition(*keys).sortWithinPartitions(*keys, order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = None
        cur = None
        state = None
        last = None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                key = tuple(getattr(row, k) for k in keys)
                if key != cur:
                    if cur is not None:
                        out.extend(folder.finish(state))
                    cur, state, last = key, folder.start(key), None
                pos = getattr(row, order)
                if pos == last:
                    continue
                last = pos
                out.extend(folder.step(state, row))
            if out:
                names = names or _names(schema)
                yield pd.DataFrame(out, columns=names)
        if cur is not None:
            tail = list(folder.finish(state))
            if tail:
                yield pd.DataFrame(tail, columns=_names(schema))

    return part.mapInPandas(run, schema)


def _names(schema) -> list[str]:
    if isinstance(schema, str):
        return [f.strip().split(" ")[0] for f in schema.split(",")]
    return schema.names


def _clean_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return str(v).strip().upper()


class LetterConfirmer:
    """Hold-to-confirm fingerspelling with text editing, per session.

    Per frame: lower the cooldown; push the gated letter (or None); on a
    frame with a hand, confirm a letter that fills the whole buffer of
    ``hold`` entries when the cooldown is 0 and it differs from the last
    confirmed letter. Then apply the frame's key: SPACE, BACKSPACE, CLEAR.

    ``emit`` selects what is produced: 'confirmations' (letter and word after
    it, plus the text after the whole frame) or 'final' (one row per session
    with sentence, word, text and the confirmation count).
    """

    def __init__(self, hold: int = 15, cooldown_extra: int = 5, emit: str = "confirmations",
                 key_field: str = "session_id"):
        self.hold = hold
        self.cooldown_extra = cooldown_extra
        self.emit = emit
        self.key_field = key_field

    def start(self, key):
        return {"key": key[0], "buf": [], "cool": 0, "last": None, "word": "", "sentence": "", "n": 0,
                "frame": None}

    def step(self, s, row):
        out = []
        if s["cool"] > 0:
            s["cool"] -= 1
        letter = row.gated_letter if isinstance(row.gated_letter, str) else None
        buf = s["buf"]
        buf.append(letter)
        if len(buf) > self.hold:
            del buf[0]
        confirmed = None
        if bool(row.has_hand) and len(buf) == self.hold and buf[0] is not None \
                and all(x == buf[0] for x in buf) and s["cool"] == 0 and buf[0] != s["last"]:
            confirmed = buf[0]
            s["word"] += confirmed
            s["last"] = confirmed
            s["cool"] = self.hold + self.cooldown_extra
            s["buf"] = []
            s["n"] += 1
        word_after = s["word"]
        self.apply_key(s, _clean_key(row.key))
        s["frame"] = int(row.frame_no)
        if confirmed is not None and self.emit == "confirmations":
            out.append((s["key"], row.frame_no, confirmed, word_after, s["sentence"] + s["word"]))
        return out

    @staticmethod
    def apply_key(s, k):
        if k == "SPACE":
            if s["word"]:
                s["sentence"] += s["word"] + " "
                s["word"] = ""
                s["last"] = None
                s["buf"] = []
        elif k == "BACKSPACE":
            if s["word"]:
                s["word"] = s["word"][:-1]
                s["last"] = None
            else:
                words = s["sentence"].rstrip().split(" ")
                kept = words[:-1]
                s["sentence"] = (" ".join(kept) + " ") if kept and any(kept) else ""
        elif k == "CLEAR":
            s["sentence"], s["word"], s["last"], s["buf"] = "", "", None, []

    def finish(self, s):
        if self.emit == "final":
            return [(s["key"], s["sentence"], s["word"], s["sentence"] + s["word"], s["n"])]
        return []


def letter_runs(frames: DataFrame, first: int, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Pack neighbouring frames of a session that have the same letter and hand and no key into one row.

    ``frames`` has the columns of ``LetterConfirmer``. Every row stands for ``n``
    frames up to ``last_frame``; ``frame_no`` is the first of them and
    ``numbers`` holds the numbers of the first ``first``. Long sessions are packed by
    many tasks, each for a range of ``chunk_frames`` frame numbers, where runs are cut."""
    keys = ["session_id", "_chunk"]
    by_frame = Window.partitionBy(*keys).orderBy("frame_no")
    distinct = (frames.withColumn("_chunk", F.floor(F.col("frame_no") / chunk_frames)).repartition(*keys)
                .dropDuplicates([*keys, "frame_no"]))
    content = F.struct("gated_letter", "has_hand", "key")
    numbered = distinct.select(*keys, "frame_no", "gated_letter", "has_hand", "key", F.row_number().over(by_frame).alias("_row"),
                               (content.eqNullSafe(F.lag(content).over(by_frame)) & F.col("key").isNull()).alias("_same"))
    runs = numbered.withColumn("_run", F.max(F.when(~F.col("_same"), F.col("_row"))).over(by_frame))
    return runs.groupBy(*keys, "_run").agg(
        F.min("frame_no").alias("frame_no"), F.max("frame_no").alias("last_frame"), F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("_row") < F.col("_run") + first, F.col("frame_no")))).alias("numbers"),
        *(F.first(c).alias(c) for c in ("gated_letter", "has_hand", "key"))).drop("_chunk", "_run")


class RunConfirmer(LetterConfirmer):
    """Letter confirmation over the rows of ``letter_runs``.

    A letter that is not confirmed when the buffer is full and the cooldown over
    won't be in the same run, nor will it twice; so later frames only refill the buffer."""

    @property
    def first(self) -> int:
        """How many frames of a run can confirm its letter."""
        return self.hold + self.cooldown_extra

    def step(self, s, row):
        out = []
        for number in row.numbers:
            out += super().step(s, Frame(int(number), row.gated_letter, row.has_hand, row.key))
        more = int(row.n) - len(row.numbers)
        if more:
            letter = row.gated_letter if isinstance(row.gated_letter, str) else None
            s["buf"] = (s["buf"] + [letter] * min(more, self.hold))[-self.hold:]
            s["cool"] = max(0, s["cool"] - more)
        s["frame"] = int(row.last_frame)
        return out


class SpellingFold(LetterConfirmer):
    """Letter confirmation for running sessions: confirmed letters, and at any
    time the session's last frame, text and number of confirmations."""

    def step(self, s, row):
        return [(*found, None, None) for found in super().step(s, row)]

    def snapshot(self, s):
        return [(s["key"], s["frame"], None, s["word"], s["sentence"] + s["word"], s["sentence"], s["n"])]


class TypingFold(LetterConfirmer):
    """Letter confirmation that gives every frame's letter, confidence and the text after the frame."""

    def step(self, s, row):
        super().step(s, row)
        return [(s["key"], row.frame_no, row.letter, row.conf, s["sentence"] + s["word"])]


CONFIRM_SCHEMA = "session_id long, frame_no long, letter string, word string, text string"
SPELLING_SCHEMA = CONFIRM_SCHEMA + ", sentence string, confirmed long"
TYPING_SCHEMA = "session_id long, frame_no long, letter string, conf double, text string"
FINAL_TEXT_SCHEMA = "session_id long, sentence string, word string, text string, confirmed long"


class LandmarkSmoother:
    """Jump-aware exponential smoothing of each hand's points per session.

    After a reset (start, or a frame where the hand is missing) the raw
    points pass through. Afterwards each point moves by ``alpha`` towards the
    raw point, or snaps to it when its x-y distance from the previous
    smoothed point exceeds ``jump``.
    """

    def __init__(self, alpha: float = 0.35, jump: float = 0.1):
        self.alpha = alpha
        self.jump = jump

    def start(self, key):
        return {"key": key[0], "lh": None, "rh": None}

    def _one(self, prev, raw):
        if raw is None or (isinstance(raw, float) and math.isnan(raw)):
            return None
        cur = np.asarray(raw, dtype=float).reshape(-1, 3)
        if prev is None:
            return cur.ravel().tolist()
        prev = np.asarray(prev, dtype=float).reshape(-1, 3)
        d = np.hypot(cur[:, 0] - prev[:, 0], cur[:, 1] - prev[:, 1])
        a = np.where(d > self.jump, 1.0, self.alpha)[:, None]
        return (a * cur + (1.0 - a) * prev).ravel().tolist()

    def step(self, s, row):
        s["lh"] = self._one(s["lh"], row.lh)
        s["rh"] = self._one(s["rh"], row.rh)
        return [(s["key"], row.frame_no, s["lh"], s["rh"])]

    def finish(self, s):
        return []


def presence_segments(hands: DataFrame, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Add ``segment`` to frames with the columns lh and rh (null without that hand).

    A segment starts where neither hand goes on from the frame before, so nothing
    that is carried from frame to frame while a hand is there passes into it, and
    the segments of a long session can be worked on apart. Segments are found per
    range of ``chunk_frames`` frame numbers; the last start before each range comes
    from a running pass over the session's short list of ranges."""
    keys = ["session_id", "_chunk"]
    base = hands.withColumn("_chunk", F.floor(F.col("frame_no") / chunk_frames)).repartition(*keys)
    by_frame = Window.partitionBy(*keys).orderBy("frame_no")
    goes_on = [F.col(hand).isNotNull() & F.coalesce(F.lag(F.col(hand).isNotNull()).over(by_frame), F.lit(True)) for hand in ("lh", "rh")]
    starts = base.withColumn("_start", F.when(~(goes_on[0] | goes_on[1]), F.col("frame_no")))
    earlier = Window.partitionBy("session_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = starts.groupBy(*keys).agg(F.max("_start").alias("_last")).select(*keys, F.max("_last").over(earlier).alias("_before"))
    so_far = F.max("_start").over(by_frame.rowsBetween(Window.unboundedPreceding, 0))
    return starts.join(before, keys).select(*hands.columns, F.coalesce(so_far, "_before", F.lit(-1)).alias("segment"))


SMOOTH_SCHEMA = "session_id long, frame_no long, lh_smooth array<double>, rh_smooth array<double>"


class PlateauSchedule:
    """Learning rate halving on validation-loss plateaus, per run.

    ``lr`` is the rate during the epoch; after it, an improvement of more than
    ``min_delta`` resets the wait, otherwise the wait grows and, at
    ``patience``, the rate is halved (not below ``min_lr``) and the wait reset.
    """

    def __init__(self, lr: float = 1e-3, factor: float = 0.5, patience: int = 3,
                 min_lr: float = 1e-6, min_delta: float = 1e-4):
        self.lr0, self.factor, self.patience = lr, factor, patience
        self.min_lr, self.min_delta = min_lr, min_delta

    def start(self, key):
        return {"key": key[0], "lr": self.lr0, "best": math.inf, "wait": 0}

    def step(self, s, row):
        lr_now = s["lr"]
        v = row.val_loss
        if v is not None and not (isinstance(v, float) and math.isnan(v)) and v < s["best"] - self.min_delta:
            s["best"] = v
            s["wait"] = 0
        else:
            s["wait"] += 1
            if s["wait"] >= self.patience and s["lr"] > self.min_lr:
                s["lr"] = max(s["lr"] * self.factor, self.min_lr)
                s["wait"] = 0
        return [(s["key"], int(row.epoch), lr_now, s["wait"])]

    def finish(self, s):
        return []


PLATEAU_SCHEMA = "run_id long, epoch int, lr double, wait int"


def _norm_key(k):
    return _clean_key(k)


class StableLetterFold:
    """Live stable-letter decoding per session: route the active model from
    switch keys, vote over the last ``buffer`` frames of the current model
    segment, emit each change of the stable letter, with the displayed fps.

    Rows carry frame_no, letter (ungated, null without a hand or label),
    conf, key and ended_us (end of processing, microseconds).
    """

    def __init__(self, buffer: int = 5, min_votes: int = 3, share: float = 0.6, min_conf: float = 0.85,
                 fps_window: int = 30, initial: str = "kinematic",
                 models: tuple[str, ...] = ("source_kaggle", "raw", "kinematic", "angles_only"),
                 available: tuple[str, ...] | None = None):
        self.buffer, self.min_votes, self.share, self.min_conf = buffer, min_votes, share, min_conf
        self.fps_window, self.initial, self.models = fps_window, initial, models
        self.available = set(available if available is not None else models)

    def start(self, key):
        return {"key": key[0], "votes": [], "last": None, "model": self.initial, "ends": []}

    def step(self, s, row):
        out = []
        ends = s["ends"]
        ends.append(int(row.ended_us))
        if len(ends) > self.fps_window:
            del ends[0]
        span = (ends[-1] - ends[0]) / 1e6
        fps = (len(ends) - 1) / span if len(ends) > 1 and span != 0 else 0.0
        letter = row.letter if isinstance(row.letter, str) else None
        votes = s["votes"]
        votes.append((letter, float(row.conf)))
        if len(votes) > self.buffer:
            del votes[0]
        counts = {}
        for l, _ in votes:
            if l is not None:
                counts[l] = counts.get(l, 0) + 1
        if counts:
            top = max(counts.values())
            winner = next(l for l, _ in votes if l is not None and counts[l] == top)
            mean = sum(c for l, c in votes if l == winner) / top
            if top >= max(self.min_votes, self.share * len(votes)) and mean >= self.min_conf \
                    and winner != s["last"]:
                s["last"] = winner
                out.append((s["key"], row.frame_no, winner, s["model"], fps))
        k = _norm_key(row.key)
        if k is not None and k.isdigit() and 1 <= int(k) <= len(self.models):
            chosen = self.models[int(k) - 1]
            if chosen in self.available and chosen != s["model"]:
                s["model"] = chosen
                s["votes"] = []
        return out

    def finish(self, s):
        return []


STABLE_LETTER_SCHEMA = "session_id long, frame_no long, letter string, model string, fps double"


class SentenceFold:
    """Word spotting and sentence building per session.

    Rows carry frame_no, top (label or null), conf, key and ts_us. A
    confident Neutral arms spotting and forgets the last word; a confident
    other word while armed and different from the last word is accepted.
    A sentence closes after CLEAR, or on the first frame of an unbroken
    Neutral run (any confidence) lasting ``timeout_s`` from its start.
    """

    def __init__(self, neutral: str = "Neutral", threshold: float = 0.85, timeout_s: float = 5.0):
        self.neutral, self.threshold, self.timeout_us = neutral, threshold, int(timeout_s * 1e6)

    def start(self, key):
        return {"key": key[0], "armed": True, "last": None, "words": [], "no": 0, "run": None,
                "run_closed": False}

    def _row(self, s, no, closed):
        return (s["key"], no, " ".join(w for _, w in s["words"]), s["words"][0][0], s["words"][-1][0], closed)

    def _close(self, s):
        out = []
        if s["words"]:
            s["no"] += 1
            out.append(self._row(s, s["no"], True))
        s["words"] = []
        return out

    def step(self, s, row):
        out = []
        top = row.top if isinstance(row.top, str) else None
        conf = float(row.conf) if row.conf is not None else 0.0
        if top == self.neutral and conf > self.threshold:
            s["armed"], s["last"] = True, None
        elif top is not None and top != self.neutral and conf > self.threshold and s["armed"] and top != s["last"]:
            s["words"].append((int(row.frame_no), top))
            s["last"], s["armed"] = top, False
        if top == self.neutral:
            if s["run"] is None:
                s["run"], s["run_closed"] = int(row.ts_us), False
            if not s["run_closed"] and int(row.ts_us) - s["run"] >= self.timeout_us:
                out.extend(self._close(s))
                s["run_closed"] = True
        else:
            s["run"], s["run_closed"] = None, False
        if _norm_key(row.key) == "CLEAR":
            out.extend(self._close(s))
        return out

    def finish(self, s):
        return [r[:5] for r in self._close(s)]

    def snapshot(self, s):
        """The open sentence so far (not closed yet), if it has words."""
        return [self._row(s, s["no"] + 1, False)] if s["words"] else []


SENTENCE_SCHEMA = "session_id long, sentence_no int, text string, first_frame long, last_frame long"
SENTENCE_EVENT_SCHEMA = SENTENCE_SCHEMA + ", closed boolean"
