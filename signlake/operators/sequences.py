"""Phrase clips: ordered per-frame kinematic vectors grouped by clip,
fixed-length padding and resampling, speed augmentation, and word spotting
and sentence building over continuous per-frame phrase scores.

A clip is a short recording (tens of frames), so a clip's frames are
gathered into one row; everything else is array functions on that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signlake.functions.landmarks import nan_to_null
from signlake.operators import features as feat
from signlake.operators.frames import FRAME, SESSION, micros, norm_key, session_window
from signlake.operators.prepare import seeded_hash, strip_text

FEATURE_WIDTH = 182


def clip_frame_vectors(frames: DataFrame) -> DataFrame:
    """Distinct (clip_id, frame_no) rows -> 182-value kinematic vector each."""
    d = frames.dropDuplicates(["clip_id", "frame_no"])

    def arr(c):
        return F.transform(F.col(c), lambda v: nan_to_null(v))

    samples = d.select("clip_id", "frame_no", "phrase", "signer",
                       arr("lh").alias("lh"), arr("rh").alias("rh"), arr("pose").alias("pose"))
    return feat.kinematic_vector(samples, ["clip_id", "frame_no", "phrase", "signer"])


def phrase_lookup(label_map: DataFrame, map_name: str = "words_full") -> DataFrame:
    """(key, label, label_id): lower-cased phrase -> exact phrase of the map."""
    m = label_map.where(F.col("map_name") == map_name)
    return m.groupBy(F.lower(F.col("label")).alias("key")).agg(
        F.min("label").alias("label"), F.min("label_id").alias("label_id"))


def assemble_clips(frames: DataFrame, label_map: DataFrame, map_name: str = "words_full") -> DataFrame:
    """One row per clip whose stripped phrase matches a map phrase (any
    case): label, label_id, signer, n_frames and frames in frame order."""
    vec = clip_frame_vectors(frames)
    clips = vec.groupBy("clip_id").agg(
        F.first("phrase").alias("phrase"), F.first("signer").alias("signer"),
        F.array_sort(F.collect_list(F.struct("frame_no", "features"))).alias("fs"))
    clips = clips.select("clip_id", "signer", F.lower(strip_text(F.col("phrase"))).alias("key"),
                         F.transform("fs", lambda s: s["features"]).alias("frames"))
    j = clips.join(phrase_lookup(label_map, map_name), "key")
    return j.select("clip_id", "label", "label_id", "signer", F.size("frames").cast("int").alias("n_frames"), "frames")


def pad_clips(clips: DataFrame, length: int = 30) -> DataFrame:
    """Append zero frames up to ``length``; keep the first ``length`` frames."""
    zero = F.array_repeat(F.lit(0.0), FEATURE_WIDTH)
    padded = F.slice(F.concat("frames", F.array_repeat(zero, length)), 1, length)
    return clips.select("clip_id", "label", "n_frames",
                        F.greatest(F.lit(length) - F.col("n_frames"), F.lit(0)).cast("int").alias("padded"),
                        padded.alias("frames"))


def resample_clips(clips: DataFrame, length: int = 30) -> DataFrame:
    """Linear interpolation in time to ``length`` frames: output j sits at
    p = j (n - 1) / (length - 1) of the original."""
    n = F.col("n_frames")

    def frame_at(j):
        p = j.cast("double") * (n - 1).cast("double") / F.lit(float(max(length - 1, 1)))
        i = F.floor(p).cast("int")
        frac = p - i
        a = F.element_at("frames", i + 1)
        b = F.element_at("frames", F.least(i + 2, n))
        return F.zip_with(a, b, lambda x, y: x + frac * (y - x))

    frames = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), frame_at)
    return clips.select("clip_id", "label", "n_frames", frames.alias("frames"),
                        *[c for c in ("label_id", "signer") if c in clips.columns])


def augment_speed(clips: DataFrame, seed: int = 42, copies: int = 2) -> DataFrame:
    """Variant 0 is each clip; variants 1..copies drop 2 or 3 frames and
    repeat as many others, keeping time order and the clip length. Which
    frames change depends only on seed, clip_id and variant."""
    v = clips.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies))).alias("variant"))
    h = seeded_hash(seed, "clip_id", "variant")
    d = (F.lit(2) + F.pmod(h, F.lit(2))).cast("int")
    size = F.size("frames")
    order = F.array_sort(F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.struct(F.xxhash64(F.lit(int(seed)), F.col("clip_id"), F.col("variant"), i).alias("k"),
                           i.alias("i"))))
    picked = v.select("*", d.alias("_d"), F.transform(order, lambda s: s["i"]).alias("_ord"))
    drop = F.slice("_ord", 1, F.col("_d"))
    rep = F.slice("_ord", F.col("_d") + 1, F.col("_d"))
    rebuilt = F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("frames") - 1),
        lambda i: F.when(F.array_contains(drop, i), F.array().cast("array<array<double>>"))
        .when(F.array_contains(rep, i), F.array(F.element_at("frames", i + 1), F.element_at("frames", i + 1)))
        .otherwise(F.array(F.element_at("frames", i + 1)))))
    out = picked.select("clip_id", "variant", "label",
                        F.when(F.col("variant") == 0, F.col("frames")).otherwise(rebuilt).alias("frames"))
    return out.select("clip_id", F.col("variant").cast("int").alias("variant"), "label", "frames")


def decoded_words(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per distinct frame: top label (lowest index on ties) and its conf."""
    from signlake.operators.decode import decode_predictions
    keep = [SESSION, FRAME, "ts", "key"]
    return decode_predictions(scores, lookup, 0.0, keep=keep).select(*keep, F.col("letter").alias("top"), "conf")


def with_spotted(decoded: DataFrame, neutral: str = "Neutral", threshold: float = 0.85) -> DataFrame:
    """Adds ``accepted``: the frame's top label is accepted as a word.

    Sessions start armed; a confident Neutral (conf > threshold) arms and
    forgets the last word; a confident other word while armed is accepted
    and disarms. Arming only happens on a confident Neutral, which also
    forgets the last word, so the accepted words are exactly the first
    confident word of each stretch between confident Neutrals: a running
    count of confident Neutrals numbers the stretches.
    """
    w = session_window()
    conf_ok = F.col("conf") > F.lit(threshold)
    is_neutral = conf_ok & F.coalesce(F.col("top") == F.lit(neutral), F.lit(False))
    candidate = conf_ok & F.col("top").isNotNull() & (F.col("top") != F.lit(neutral))
    seg = F.sum(is_neutral.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    s = decoded.select("*", seg.alias("_seg"), candidate.alias("_cand"))
    first = F.min(F.when(F.col("_cand"), F.col(FRAME))).over(Window.partitionBy(SESSION, "_seg"))
    return s.select("*", F.coalesce(F.col(FRAME) == first, F.lit(False)).alias("accepted")).drop("_seg", "_cand")


def spot_words(decoded: DataFrame, neutral: str = "Neutral", threshold: float = 0.85) -> DataFrame:
    """Accepted words per session: (session_id, frame_no, word, conf)."""
    return with_spotted(decoded, neutral, threshold).where("accepted").select(
        SESSION, FRAME, F.col("top").alias("word"), "conf")


def with_sentences(decoded: DataFrame, neutral: str = "Neutral", timeout_s: float = 5.0,
                   threshold: float = 0.85) -> DataFrame:
    """Adds ``accepted``, ``clear`` (the key closes the sentence after this
    frame) and ``sentence``, a number that grows whenever one closes. A
    sentence closes after a CLEAR key, or at the first frame of an unbroken
    Neutral run (any confidence) that lasts ``timeout_s`` seconds from the
    run's start."""
    w = session_window()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_n = F.coalesce(F.col("top") == F.lit(neutral), F.lit(False))
    changed = F.coalesce(is_n != F.lag(is_n).over(w), F.lit(True)).cast("int")
    spotted = with_spotted(decoded, neutral, threshold)
    runs = spotted.select("*", is_n.alias("is_n"), F.sum(changed).over(upto).alias("run"))
    t = micros(F.col("ts"))
    run_start = F.min(t).over(Window.partitionBy(SESSION, "run"))
    timed = runs.select("*", (F.col("is_n") & (t - run_start >= F.lit(int(timeout_s * 1e6)))).alias("late"))
    first_late = F.min(F.when(F.col("late"), F.col(FRAME))).over(Window.partitionBy(SESSION, "run"))
    closes = timed.select(
        "*", (F.col(FRAME) == first_late).alias("timeout_close"),
        F.coalesce(norm_key() == F.lit("CLEAR"), F.lit(False)).alias("clear"))
    return closes.select(
        "*",
        (F.coalesce(F.sum(F.col("clear").cast("int")).over(before), F.lit(0))
         + F.sum(F.coalesce(F.col("timeout_close"), F.lit(False)).cast("int")).over(upto)).alias("sentence"))


def subtitles(decoded: DataFrame) -> DataFrame:
    """Per frame, whether its word is accepted and the open sentence after the frame and its key."""
    so_far = Window.partitionBy(SESSION, "sentence").orderBy(FRAME).rowsBetween(Window.unboundedPreceding, 0)
    words = F.collect_list(F.when(F.col("accepted"), F.col("top"))).over(so_far)
    return with_sentences(decoded).select(
        SESSION, FRAME, "ts", "key", "top", "conf", "accepted",
        F.when(F.col("clear"), F.lit("")).otherwise(F.array_join(words, " ")).alias("subtitle"))


def continuous_sentences(decoded: DataFrame, neutral: str = "Neutral", timeout_s: float = 5.0,
                         threshold: float = 0.85, finished: bool = False) -> DataFrame:
    """Sentences of spotted words per session; see ``with_sentences`` for when
    they close. ``finished`` leaves out those still open at the end."""
    sent = with_sentences(decoded, neutral, timeout_s, threshold)
    if finished:
        current = F.max(F.col("sentence") + F.col("clear").cast("int")).over(Window.partitionBy(SESSION))
        sent = sent.withColumn("_current", current).where(F.col("sentence") < F.col("_current"))
    j = sent.where("accepted")
    g = j.groupBy(SESSION, "sentence").agg(
        F.array_sort(F.collect_list(F.struct(FRAME, F.col("top").alias("word")))).alias("ws"),
        F.min(FRAME).alias("first_frame"), F.max(FRAME).alias("last_frame"))
    num = F.row_number().over(Window.partitionBy(SESSION).orderBy("sentence"))
    return g.select(SESSION, num.cast("int").alias("sentence_no"),
                    F.array_join(F.transform("ws", lambda s: s["word"]), " ").alias("text"),
                    "first_frame", "last_frame")


def mixed_subtitles(frames: DataFrame, confirmed: DataFrame, neutral: str = "Neutral", threshold: float = 0.85) -> DataFrame:
    """Per frame, the open sentence of accepted phrases and of words spelt letter by letter.

    ``frames`` holds phrase scores as ``with_sentences`` takes them; ``confirmed``
    the frames at which a letter was confirmed. Letters make one word until a phrase is
    accepted, the signer rests in a sure Neutral pose, or the key SPACE is pressed;
    sentences close as in ``with_sentences``."""
    w = session_window()
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    letters = confirmed.select(SESSION, FRAME, F.col("letter").alias("spelt"))
    joined = with_sentences(frames, neutral, threshold=threshold).join(letters, [SESSION, FRAME], "left")
    parts = F.col("accepted") | ((F.col("top") == F.lit(neutral)) & (F.col("conf") > F.lit(threshold)))
    space = F.coalesce(norm_key() == F.lit("SPACE"), F.lit(False))
    words = joined.select("*", (F.sum(F.coalesce(parts, F.lit(False)).cast("int")).over(upto)
                                + F.coalesce(F.sum(space.cast("int")).over(before), F.lit(0))).alias("_word"))
    first = F.min(F.when(F.col("spelt").isNotNull(), F.col(FRAME))).over(Window.partitionBy(SESSION, "sentence", "_word"))
    added = F.concat(F.when(F.col("accepted"), F.concat(F.lit(" "), "top")).otherwise(F.lit("")),
                     F.when(F.col(FRAME) == first, F.lit(" ")).otherwise(F.lit("")), F.coalesce("spelt", F.lit("")))
    so_far = Window.partitionBy(SESSION, "sentence").orderBy(FRAME).rowsBetween(Window.unboundedPreceding, 0)
    pieces = words.select("*", F.nullif(added, F.lit("")).alias("_added"))
    text = F.ltrim(F.array_join(F.collect_list("_added").over(so_far), ""))
    return pieces.select(SESSION, FRAME, F.col("top").alias("phrase"), "conf", "accepted", F.col("spelt").alias("letter"),
                         F.when(F.col("clear"), F.lit("")).otherwise(text).alias("subtitle"))
