"""A quality classifier made of a few readable rules on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import held_out, let

#: Documents to learn from at most; the tree paths and weights settle well below it.
TRAINING_ROWS = 20_000


def text_statistics(text: Column) -> Column:
    """A struct of statistics of a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / chars

    def of_words(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        again = F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1))))
        return F.struct(F.log1p(F.size(words).cast("double")).alias("log_words"), (F.length(text) / n).alias("chars_per_word"),
                        (F.size(F.array_distinct(words)) / n).alias("distinct_words"), (again / n).alias("repeated_words"))

    words = let(F.filter(F.split(text, r"\s+"), lambda w: w != ""), of_words)
    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    return F.struct(words.alias("w"), share(r"\P{Lu}+").alias("capitals"), share(r"\P{N}+").alias("digits"),
                    share(r"[\p{L}\p{N}\s.,]+").alias("symbols"), F.log1p((chars / lines)).alias("log_line"))


STATISTICS = ("w.log_words", "w.chars_per_word", "w.distinct_words", "w.repeated_words",
              "capitals", "digits", "symbols", "log_line")


@dataclass
class RuleModel:
    """Rules, each a list of (statistic, at most?, threshold), with their weights."""

    rules: list[list[tuple[int, bool, float]]]
    weights: np.ndarray
    bias: float

    def column(self, statistics: str) -> Column:
        """The probability of good quality as a Spark expression over the struct ``statistics``."""
        total = F.lit(float(self.bias))
        for rule, weight in zip(self.rules, self.weights.tolist()):
            met = F.lit(True)
            for k, below, limit in rule:
                value = F.col(f"{statistics}.{STATISTICS[k]}")
                met = met & ((value <= limit) if below else (value > limit))
            total = total + F.when(met, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _tree_paths(x: np.ndarray, residual: np.ndarray, depth: int, path=()) -> list:
    """Paths to the nodes of a regression tree that splits at quantiles."""
    best = (1e-9, None)
    for k in range(x.shape[1]) if depth and len(x) >= 20 else ():
        for limit in np.unique(np.quantile(x[:, k], np.linspace(0.02, 0.98, 33))):
            left = x[:, k] <= limit
            n = int(left.sum())
            if 5 <= n <= len(x) - 5:
                a, b = residual[left].sum(), residual[~left].sum()
                gain = a * a / n + b * b / (len(x) - n) - (a + b) ** 2 / len(x)
                if gain > best[0]:
                    best = (gain, (k, float(limit), left))
    if best[1] is None:
        return [(list(path), float(residual.mean()))] if path and len(x) else []
    k, limit, left = best[1]
    inner = [(list(path), 0.0)] if path else []
    return (inner + _tree_paths(x[left], residual[left], depth - 1, (*path, (k, True, limit)))
            + _tree_paths(x[~left], residual[~left], depth - 1, (*path, (k, False, limit))))


def _matches(x: np.ndarray, rule: list) -> np.ndarray:
    met = np.ones(len(x), bool)
    for k, below, limit in rule:
        met &= (x[:, k] <= limit) if below else (x[:, k] > limit)
    return met


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 12, depth: int = 3, penalty: float = 2e-3) -> RuleModel:
    """Boost small trees, take their paths as rules, and weigh these by logistic lasso."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    bias = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return RuleModel([], np.zeros(0), bias)
    rules, score = [], np.full(len(x), bias)
    for _ in range(trees):
        for rule, value in _tree_paths(x, y - 1 / (1 + np.exp(-score)), depth):
            score += 2 * value * _matches(x, rule)
            if rule not in rules:
                rules.append(rule)
    met = np.stack([_matches(x, r) for r in rules], axis=1).astype(float)
    # Proximal gradient steps with momentum; the step suits the largest curvature.
    step = 4 * len(x) / np.linalg.norm(np.column_stack((met, np.ones(len(x)))), 2) ** 2
    weights, ahead, t = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    for _ in range(1500):
        error = 1 / (1 + np.exp(-(met @ ahead + bias))) - y
        new = ahead - step * (met.T @ error) / len(x)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        bias -= step * error.mean()
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        weights, ahead = new, new + (old - 1) / t * (new - weights)
    chosen = np.flatnonzero(weights)
    return RuleModel([rules[i] for i in chosen], weights[chosen], float(bias))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> RuleModel:
    """Learn from at most ``training_rows`` labelled documents, chosen by a hash of their id.

    Held-out ids and null labels are never learnt from; without labelled
    documents of both kinds the score is the share of good ones, or one half."""
    known = (labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
             .orderBy(F.xxhash64("_id")).limit(training_rows))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(known), "_id")
            .select("_label", text_statistics(F.col("_text")).alias("s")).select("_label", *[f"s.{c}" for c in STATISTICS]).toPandas())
    return fit_rules(rows.iloc[:, 1:].to_numpy(float), rows["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """Every row, packed into ``row``, with its ``score`` from 0 to 1; null and empty texts are scored as empty."""
    rows = docs.select(F.struct("*").alias("row"), text_statistics(F.col(text_col)).alias("statistics"))
    return rows.select("row", model.column("statistics").alias("score"))


def keep_good(docs: DataFrame, model: RuleModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents, columns as they were, whose score is at least ``least``."""
    return score_quality(docs, model, text_col).where(F.col("score") >= least).select("row.*")
