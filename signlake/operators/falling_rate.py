"""Train the letter network in small batches, at a steady learning rate or at one
that falls when validation loss stalls.

Each epoch, every partition goes through its rows in small batches from the
same weights, and the results are averaged by rows. The network has hidden
sigmoid layers and is laid out as MLlib's multilayer perceptron, so the best
epoch's weights become an ordinary MLlib model.
"""

from __future__ import annotations

import math
from collections import namedtuple
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.operators.folds import PlateauSchedule

BATCH = 32
#: Fewer rows than this aren't dealt to several tasks, since each would take too few steps.
ROWS_PER_TASK = 4096
#: The same at a steady rate, where an epoch has about so many steps in every task.
ROWS_PER_STEADY_TASK = 16_384
STEPS = 1000
STEADY_RATE = 0.001
Epoch = namedtuple("Epoch", ["epoch", "val_loss"])


def _layers(weights: np.ndarray, sizes: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the weights and biases of every layer, as MLlib orders them."""
    found, at = [], 0
    for n, m in zip(sizes, sizes[1:]):
        found.append((weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]))
        at += n * m + m
    return found


def _forward(weights: np.ndarray, sizes: tuple[int, ...], x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """What goes into each layer, and the logarithm of each class's probability."""
    *hidden, (last, bias) = _layers(weights, sizes)
    inputs = [x]
    for layer, shift in hidden:
        inputs.append(1 / (1 + np.exp(-np.clip(inputs[-1] @ layer + shift, -50, 50))))
    scores = inputs[-1] @ last + bias
    scores -= scores.max(axis=1, keepdims=True)
    return inputs, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def gradient(weights: np.ndarray, sizes: tuple[int, ...], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The slope of the mean cross-entropy loss of some rows, for every weight."""
    inputs, logs = _forward(weights, sizes, x)
    error = np.exp(logs)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    parts = []
    for number, (layer, _) in reversed(list(enumerate(_layers(weights, sizes)))):
        given = inputs[number]
        parts = [(given.T @ error).ravel(), error.sum(0), *parts]
        if number:
            error = error @ layer.T * given * (1 - given)
    return np.concatenate(parts)


def _stacked(rows: DataFrame) -> DataFrame:
    """The rows of each batch and split as one block of bytes, which tasks read again every epoch without converting rows."""
    def stack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [(split, np.stack(part["features"].to_numpy()).astype(float).tobytes(), part["label_id"].to_numpy(np.int64).tobytes())
                      for split, part in batch.groupby("split")]
            yield pd.DataFrame(blocks, columns=["split", "x", "y"])
    return rows.select("split", "features", "label_id").mapInPandas(stack, "split string, x binary, y binary")


def _one_epoch(blocks: DataFrame, state: np.ndarray, sizes: tuple[int, ...], rate: float, done: int, seed: int,
               passes: int = 1) -> tuple[dict, np.ndarray]:
    """Mean loss and accuracy of each split at ``state``, and the averaged state after so
    many passes from there, if every task has taken ``done`` steps before.

    A state is the weights and both running moments of their slopes."""
    sums = ["loss", "right", "rows", "val_loss", "val_right", "val_rows"]

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, mean, square = (part.copy() for part in np.split(state, 3))
        given, step, measured = weights.copy(), done, {"train": np.zeros(3), "validation": np.zeros(3)}
        for split, x, y in (block for batch in batches for block in batch.itertuples(index=False)):
            y = np.frombuffer(y, np.int64)
            x = np.frombuffer(x).reshape(len(y), -1)
            logs = _forward(given, sizes, x)[1]
            measured[split] += (-logs[np.arange(len(y)), y].sum(), (logs.argmax(axis=1) == y).sum(), len(y))
            if split != "train":
                continue
            rng = np.random.default_rng((seed, step))
            order = np.array([rng.permutation(len(y)) for _ in range(passes)]).ravel()
            for at in range(0, len(order), BATCH):
                some = order[at:at + BATCH]
                slope = gradient(weights, sizes, x[some], y[some])
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                step += 1  # the moments start at zero, which the first steps have to make up for
                weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        found = np.concatenate((measured["train"], measured["validation"]))
        if found.any():
            yield pd.DataFrame([[np.concatenate((weights, mean, square)), *found]], columns=["state", *sums])

    results = blocks.mapInPandas(descend, ", ".join(["state array<double>", *(f"{name} double" for name in sums)]))
    average = Summarizer.metrics("mean").summary(F.col("state"), F.col("rows"))
    found = results.withColumn("state", array_to_vector("state")).select(average.alias("s"), *[F.sum(name).alias(name) for name in sums]).select("s.mean", *sums).first()
    share = lambda part, rows: found[part] / found[rows] if found[rows] else None
    return {"loss": share("loss", "rows"), "accuracy": share("right", "rows"),
            "val_loss": share("val_loss", "val_rows"), "val_accuracy": share("val_right", "val_rows")}, found["mean"].toArray()


def _start(sizes: tuple[int, ...], seed: int) -> np.ndarray:
    """Random weights without biases, and running moments of zero."""
    shape = [part for n, m in zip(sizes, sizes[1:]) for part in ((n, m), (1, m))]
    rng = np.random.default_rng(seed)
    start = [rng.uniform(-1, 1, a * b) * (math.sqrt(6 / (a + b)) if a > 1 else 0) for a, b in shape]
    return np.concatenate((*start, np.zeros(2 * sum(a * b for a, b in shape))))


def _as_model(state: np.ndarray, sizes: tuple[int, ...], train: DataFrame, seed: int) -> MultilayerPerceptronClassificationModel:
    # A fit without iterations turns the weights into a model.
    mlp = MultilayerPerceptronClassifier(featuresCol="fv", labelCol="y", layers=list(sizes), seed=seed, maxIter=0,
                                         initialWeights=Vectors.dense(np.split(state, 3)[0]))
    return mlp.fit(train.limit(10).select(array_to_vector("features").alias("fv"), F.col("label_id").cast("double").alias("y")))


def fit_in_batches(prepared: DataFrame, sizes: tuple[int, ...], seed: int = 42, max_epochs: int = 50, patience: int = 5,
                   max_passes: int = 20, id_col: str = "sample_id") -> tuple:
    """Train on the rows of split 'train' at a steady rate; returns (model, history, best epoch).

    An epoch goes through all rows, and through few rows up to ``max_passes`` times,
    so that it takes about ``STEPS`` steps. Training stops after ``patience`` epochs
    in a row without a new lowest validation loss; without validation rows it
    doesn't stop early, and the epoch of the lowest training loss is kept."""
    rows = prepared.where("split <> 'test'").select(id_col, "split", "features", "label_id")
    count = rows.where("split = 'train'").count()
    tasks = count // ROWS_PER_STEADY_TASK + 1
    # Dealt by id, every task sees all labels, and a repeated run the same rows in the same order.
    blocks = _stacked(rows.repartition(tasks, id_col).sortWithinPartitions(id_col)).cache()
    steps = count // tasks // BATCH + 1
    passes = min(max_passes, -(-STEPS // steps))
    best, history = (math.inf, None, 0), []
    _, state = _one_epoch(blocks, _start(sizes, seed), sizes, STEADY_RATE, 0, seed, passes)
    for epoch in range(1, max_epochs + 1):
        # An epoch is measured by the tasks that go on with the next one.
        measured, following = _one_epoch(blocks, state, sizes, STEADY_RATE, epoch * steps * passes, seed, passes if epoch < max_epochs else 0)
        history.append({"epoch": epoch, **measured})
        watched = measured["loss"] if measured["val_loss"] is None else measured["val_loss"]
        if watched < best[0]:
            best = (watched, state, epoch)
        elif measured["val_loss"] is not None and epoch - best[2] >= patience:
            break
        state = following
    model = _as_model(best[1], sizes, prepared.where("split = 'train'"), seed)
    blocks.unpersist()
    return model, history, best[2]


def fit_with_falling_rate(prepared: DataFrame, n_features: int, n_classes: int, hidden: int = 64, seed: int = 42,
                          max_epochs: int = 50, patience: int = 5, schedule: PlateauSchedule | None = None) -> tuple:
    """Train on the rows of split 'train'; returns (model, history, best epoch).

    ``schedule`` sets each epoch's rate from the validation losses before it.
    Training stops after ``patience`` epochs in a row without a new lowest
    validation loss; without validation rows it neither stops early nor slows
    down, and the last epoch's model is returned."""
    schedule, sizes = schedule or PlateauSchedule(), (n_features, hidden, n_classes)
    rows = prepared.where("split <> 'test'").select("split", "features", "label_id")
    train = rows.where("split = 'train'")
    count = train.count()
    tasks = count // ROWS_PER_TASK + 1
    blocks, steps = _stacked(rows.coalesce(tasks)).cache(), count // tasks // BATCH + 1
    state = _start(sizes, seed)
    plan, best, history = schedule.start((0,)), (math.inf, state, 0), []
    for epoch in range(1, max_epochs + 1):
        rate = plan["lr"]
        _, state = _one_epoch(blocks, state, sizes, rate, (epoch - 1) * steps, seed)
        measured, _ = _one_epoch(blocks, state, sizes, rate, epoch * steps, seed, 0)
        history.append({"epoch": epoch, "lr": rate, **measured})
        val_loss = measured["val_loss"]
        if val_loss is None:
            best = (math.inf, state, epoch)
            continue
        schedule.step(plan, Epoch(epoch, val_loss))
        if val_loss < best[0]:
            best = (val_loss, state, epoch)
        elif epoch - best[2] >= patience:
            break
    blocks.unpersist()
    return _as_model(best[1], sizes, train, seed), history, best[2]
