"""Identify languages with a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signlake.llm.common import WordMemory, held_out, in_blocks, let, sums

#: Documents to learn from, shared out evenly among the languages, and words of each.
TRAINING_DOCUMENTS, TRAINING_WORDS = 4000, 40
#: With many languages, each still has so many documents to learn from, or all it has.
LEAST_DOCUMENTS = 100
#: Positions that go through the network at once.
POSITIONS = 1 << 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteGru:
    """Gated recurrent units that read a word's bytes from either side; every position is labelled.

    Each direction has input weights per byte (256, 3H), recurrent weights
    (H, 3H) and a bias for the candidate's recurrent part (H); the columns are
    update gate, reset gate and candidate."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], hidden: int = 16, seed: int = 3, kind=np.float32) -> ByteGru:
        rng, w = np.random.default_rng(seed), {}
        for side in "fb":
            w[side + "x"] = rng.normal(0, 0.3, (256, 3 * hidden))
            w[side + "h"] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden))
            w[side + "c"] = np.zeros(hidden)
            w[side + "o"] = rng.normal(0, hidden ** -0.5, (hidden, len(languages)))
        w["bias"] = np.zeros(len(languages))
        return cls(languages, {k: v.astype(kind) for k, v in w.items()})

    def _steps(self, side: str, length: int) -> range:
        return range(length) if side == "f" else range(length - 1, -1, -1)

    def _read(self, side: str, text: np.ndarray, there: np.ndarray):
        """States after each position (time, word, unit) and what training needs of each step."""
        x, h_in, c = (self.weights[side + k] for k in "xhc")
        size, kept = len(h_in), {}
        state = np.zeros((text.shape[0], size), x.dtype)
        states = np.empty((text.shape[1], *state.shape), x.dtype)
        for t in self._steps(side, text.shape[1]):
            inner, outer = state @ h_in, x[text[:, t]]
            gates = _sigmoid(inner[:, :2 * size] + outer[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            part = inner[:, 2 * size:] + c
            candidate = np.tanh(outer[:, 2 * size:] + reset * part)
            kept[t] = state, update, reset, part, candidate
            state = np.where(there[:, t, None], candidate + update * (state - candidate), state)
            states[t] = state
        return states, kept

    def _label(self, states: dict[str, np.ndarray]) -> np.ndarray:
        logits = states["f"] @ self.weights["fo"] + states["b"] @ self.weights["bo"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def label_positions(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (time, word, language) for the bytes of words, and which positions exist."""
        text, there = _padded(words)
        return self._label({side: self._read(side, text, there)[0] for side in "fb"}), there.T

    def gradients(self, text: np.ndarray, there: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy per position and its gradients, by backpropagation through time."""
        read = {side: self._read(side, text, there) for side in "fb"}
        odds = self._label({side: read[side][0] for side in "fb"})
        at = there.T
        own = np.take_along_axis(odds, np.broadcast_to(label[None, :, None], (*at.shape, 1)), axis=2)[..., 0]
        loss = float(-np.log(own[at] + 1e-12).mean())
        error = odds.copy()
        error[:, np.arange(len(label)), label] -= 1
        error *= at[..., None] / at.sum()
        out = {"bias": error.sum(axis=(0, 1))}
        for side in "fb":
            states, kept = read[side]
            h_in, size = self.weights[side + "h"], len(self.weights[side + "h"])
            out[side + "o"] = np.einsum("tnh,tnl->hl", states, error)
            grow = {k: np.zeros_like(self.weights[side + k]) for k in "xhc"}
            back = np.zeros_like(states[0])
            for t in reversed(self._steps(side, text.shape[1])):
                back = back + error[t] @ self.weights[side + "o"].T
                state, update, reset, part, candidate = kept[t]
                here = back * there[:, t, None]
                d_candidate = here * (1 - update) * (1 - candidate ** 2)
                d_update = here * (state - candidate) * update * (1 - update)
                d_reset = d_candidate * part * reset * (1 - reset)
                inner = np.concatenate((d_update, d_reset, d_candidate * reset), axis=1)
                np.add.at(grow["x"], text[:, t], np.concatenate((d_update, d_reset, d_candidate), axis=1))
                grow["h"] += state.T @ inner
                grow["c"] += inner[:, 2 * size:].sum(axis=0)
                back = back - here + here * update + inner @ h_in.T
            out |= {side + k: v for k, v in grow.items()}
        return loss, out

    def fit(self, words: list[bytes], labels: np.ndarray, epochs: int = 4, batch: int = 256, rate: float = 0.01, seed: int = 5) -> None:
        """Adam steps over batches of words of similar length."""
        rng, first, second, n = np.random.default_rng(seed), {}, {}, 0
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for epoch in range(epochs):
            order = np.lexsort((rng.random(len(words)), lengths))
            starts = np.arange(0, len(words), batch)
            for start in rng.permutation(starts).tolist():
                chosen = order[start:start + batch]
                _, slopes = self.gradients(*_padded([words[i] for i in chosen]), labels[chosen])
                n += 1
                for k, g in slopes.items():
                    first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                    second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                    step = first[k] / (1 - 0.9 ** n) / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-8)
                    self.weights[k] -= (rate / (1 + epoch) * step).astype(self.weights[k].dtype)

    def word_sums(self, words: list[str]) -> np.ndarray:
        """For each word the probabilities of its positions summed, and their number."""
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        order, out = np.argsort(lengths, kind="stable"), np.zeros((len(words), len(self.languages) + 1), np.float32)
        end = len(order)
        while end:  # longest first, so that a batch's first word sets its width
            start = max(0, end - max(1, POSITIONS // max(1, int(lengths[order[end - 1]]))))
            odds, there = self.label_positions([coded[i] for i in order[start:end]])
            out[order[start:end], :-1] = (odds * there[..., None]).sum(axis=0)
            end = start
        out[:, -1] = lengths
        return out


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (word, time), zero after the end, and which are there."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    there = np.arange(lengths.max(initial=1)) < lengths[:, None]
    text = np.zeros(there.shape, np.uint8)
    text[there] = np.frombuffer(b"".join(words), np.uint8)
    return text, there


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         documents: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS) -> ByteGru:
    """Learn from ``words`` words of some documents of every language, chosen by a hash of their id.

    The words come from all over a text; long runs without a space are cut into
    pieces. Rare languages have their words repeated. Held-out ids and null languages are never learnt from. Every language weighs the same."""
    known = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"))
    counts = known.groupBy("_lang").agg(F.count("*").alias("n"))
    share = max(documents // max(counts.count(), 1), LEAST_DOCUMENTS)
    # Few rows are left to be ranked: those with low hashes, some four times as many as needed.
    low = F.xxhash64("_id").cast("double") <= F.lit(-2.0 ** 63) + F.lit(2.0 ** 64) * F.least(F.lit(4.0 * share) / F.col("n"), F.lit(1.0))
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id"))
    known = (known.join(F.broadcast(counts), "_lang").where(low).select("_id", "_lang", rank.alias("_rank"))
             .where(F.col("_rank") <= share).drop("_rank"))
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(r"(\S{1,20})"), F.lit(1))
    run = let(pieces, lambda w: F.slice(F.filter(w, lambda _, i: i % F.greatest(F.floor(F.size(w) / words), F.lit(1)) == 0), 1, words))
    rows = (docs.select(F.col(id_col).alias("_id"), text_col).join(F.broadcast(known), "_id")
            .select("_lang", F.explode(run).alias("word")).toPandas())
    languages = sorted(rows["_lang"].unique().tolist())
    model = ByteGru.new(languages)
    if len(languages) > 1:
        most = int(rows["_lang"].value_counts().median())
        rows = rows.sample(frac=1, random_state=1)
        rows = rows.take(np.concatenate([np.resize(at, most) for at in rows.groupby("_lang").indices.values()]))
        model.fit([w.encode() for w in rows["word"]], rows["_lang"].map(languages.index).to_numpy())
    return model


def predict_languages(docs: DataFrame, model: ByteGru, id_col: str = "doc_id", text_col: str = "text",
                      block_chars: int = 500_000) -> DataFrame:
    """The most probable language of every whole text.

    Every byte of every word is labelled; a text's probabilities are the mean
    over its positions. A word met before is not read again. Returns doc_id,
    lang_pred, score; null texts and texts without a letter are ``und`` with
    score 0, as is every text if no language was learnt."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, names = WordMemory(model.word_sums), np.array([*model.languages, "und"])
        for batch in batches:
            texts, lettered = [t or "" for t in batch.column("text").to_pylist()], batch.column("lettered").to_numpy(zero_copy_only=False)
            for a, b in in_blocks(texts, block_chars):
                values, counts = memory(texts[a:b], str.split)
                total = np.stack([sums(column, counts) for column in values.T.astype(np.float64)], axis=1)
                odds = total[:, :-1] / np.maximum(total[:, -1:], 1)
                named = lettered[a:b].astype(bool) & (len(model.languages) > 0)
                best = np.where(named, odds.argmax(axis=1) if odds.shape[1] else 0, len(names) - 1)
                score = np.where(named, odds.max(axis=1, initial=0), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(names[best].tolist(), pa.string()), pa.array(np.clip(score, 0, 1))],
                                                 ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
