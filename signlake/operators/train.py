"""Classifier training and scoring with MLlib.

A run cleans and encodes labels, splits rows by label with a seeded hash,
fits standardisation statistics on the training split, then trains a
multilayer perceptron in epochs: each epoch continues from the
previous epoch's weights, losses and accuracies are measured on the training
and validation rows, and training stops after ``patience`` epochs without a
lower validation loss, keeping the best epoch's weights.

Letter models go through their rows in small batches inside Spark's tasks, so
that an epoch is one pass over stored blocks of rows. Phrase models, with many
features and few clips, continue L-BFGS, where every iteration is a job.

The features, and then the prepared rows, are written to the shared folder and
read back, so labels, scaling and fits never recompute the feature pipeline and
survive lost executors without replaying it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import prepare as prep
from signlake.operators.falling_rate import fit_in_batches
from signlake.session import fresh_subdir
from signlake.sources.versions import current_version, new_version


@dataclass
class TrainConfig:
    hidden: tuple[int, ...] = (64,)
    seed: int = 42
    max_epochs: int = 50
    patience: int = 5
    iters_per_epoch: int = 20  # L-BFGS iterations, or most passes over few rows
    block_size: int = 128


@dataclass
class TrainedRun:
    model: MultilayerPerceptronClassificationModel
    labels: list[str]
    means: list[float]
    scales: list[float]
    history: list[dict] = field(default_factory=list)
    epochs: int = 0
    best_epoch: int = 0
    data_path: str = ""


def _fill_nulls(col: str = "features"):
    return F.transform(F.col(col), lambda v: F.coalesce(v.cast("double"), F.lit(0.0)))


def prepare_rows(spark: SparkSession, rows: DataFrame, seed: int, id_col: str = "sample_id",
                 test_ids: DataFrame | None = None) -> tuple[DataFrame, list[str], list[float], list[float], str]:
    """Clean, encode, split and standardise ``rows`` (id, label, features).

    Returns the prepared rows read back from the shared folder, the label
    vocabulary (index order), and the training-split means and scales.
    Missing feature values become the training mean (0 after scaling). With
    ``test_ids``, exactly those rows are the test rows and all others are for
    training and validation.
    """
    clean = prep.clean_labels(rows)
    vocab = prep.encode_labels(clean).orderBy("label_id").select("label").collect()
    labels = [r.label for r in vocab]
    if test_ids is None:
        split = prep.stratified_split(clean, seed, id_col=id_col)
    else:
        ids = test_ids.select(id_col).distinct()
        others = prep.stratified_split(clean.join(ids, id_col, "left_anti"), seed, id_col=id_col)
        others = others.withColumn("split", F.when(F.col("split") == "test", "train").otherwise(F.col("split")))
        split = others.unionByName(clean.join(ids, id_col, "left_semi").withColumn("split", F.lit("test")))
    lookup = spark.createDataFrame([(l, i) for i, l in enumerate(labels)], "label string, label_id int")
    encoded = split.join(lookup, "label")
    stats = prep.standardize_stats(encoded.where(F.col("split") == "train"))
    arr = stats.orderBy("idx").collect()
    means = [float(r.mean) if r.mean is not None else 0.0 for r in arr]
    scales = [float(r.scale) for r in arr]
    scaled = prep.apply_standardize(encoded, means, scales).withColumn("features", _fill_nulls())
    path = fresh_subdir(spark, "prepared")
    scaled.select(id_col, "label", "label_id", "split", "features").write.parquet(path)
    return spark.read.parquet(path), labels, means, scales, path


def _vectors(df: DataFrame) -> DataFrame:
    return df.select("*", array_to_vector("features").alias("fv"), F.col("label_id").cast("double").alias("y"))


def _epoch_metrics(model, df: DataFrame) -> dict:
    """Cross-entropy loss and accuracy per split, in one aggregate job."""
    scored = model.transform(df).select(
        "split", "y", vector_to_array("probability").alias("p"), "prediction")
    rows = scored.groupBy("split").agg(
        F.avg(-F.log(F.greatest(F.element_at("p", F.col("y").cast("int") + 1), F.lit(1e-15)))).alias("loss"),
        F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("acc")).collect()
    return {r.split: (float(r.loss), float(r.acc)) for r in rows}


def fit_mlp(prepared: DataFrame, n_features: int, n_classes: int, cfg: TrainConfig) -> tuple:
    """Epoch-wise L-BFGS training with early stopping on validation loss."""
    data = _vectors(prepared).cache()
    train = data.where(F.col("split") == "train")
    fit_eval = data.where(F.col("split") != "test")
    layers = [n_features, *cfg.hidden, n_classes]
    weights = None
    best = (math.inf, None, 0)
    history = []
    wait = 0
    epoch = 0
    model = None
    for epoch in range(1, cfg.max_epochs + 1):
        mlp = MultilayerPerceptronClassifier(featuresCol="fv", labelCol="y", layers=layers, seed=cfg.seed,
                                             maxIter=cfg.iters_per_epoch, blockSize=cfg.block_size)
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(train)
        weights = model.weights
        m = _epoch_metrics(model, fit_eval)
        loss, acc = m.get("train", (None, None))
        vloss, vacc = m.get("validation", (None, None))
        history.append({"epoch": epoch, "loss": loss, "accuracy": acc, "val_loss": vloss, "val_accuracy": vacc})
        monitored = vloss if vloss is not None else loss
        if monitored < best[0]:
            best = (monitored, model, epoch)
            wait = 0
        else:
            wait += 1
            if wait >= cfg.patience:
                break
    data.unpersist()
    best_model = best[1] if best[1] is not None else model
    return best_model, history, epoch, best[2]


def train_run(spark: SparkSession, rows: DataFrame, n_features: int, cfg: TrainConfig,
              id_col: str = "sample_id", test_ids: DataFrame | None = None) -> TrainedRun:
    features = fresh_subdir(spark, "features")
    prep.clean_labels(rows).select(id_col, "label", "features").write.parquet(features)
    prepared, labels, means, scales, path = prepare_rows(spark, spark.read.parquet(features), cfg.seed, id_col, test_ids)
    model, history, best_epoch = fit_in_batches(prepared, (n_features, *cfg.hidden, len(labels)), cfg.seed, cfg.max_epochs,
                                                cfg.patience, cfg.iters_per_epoch, id_col)
    run = TrainedRun(model, labels, means, scales, history, len(history), best_epoch, path)
    run.prepared = prepared
    return run


def label_of(index_1based, labels: list[str]):
    """Class label for a 1-based class position, from the (small) label
    vocabulary held as a literal array; null outside the vocabulary."""
    vocab = F.array(*[F.lit(l) for l in labels]) if labels else F.array().cast("array<string>")
    return F.when((index_1based >= 1) & (index_1based <= len(labels)), F.element_at(vocab, index_1based))


def score(model, labels: list[str], df: DataFrame, keep: list[str]) -> DataFrame:
    """Add class probabilities, predicted label and confidence to
    standardised ``features`` rows."""
    scored = model.transform(df.select(*keep, array_to_vector("features").alias("fv")))
    out = scored.select(*keep, vector_to_array("probability").alias("probs"))
    pos = F.array_position("probs", F.array_max("probs")).cast("int")
    staged = out.select("*", pos.alias("_pos"))
    return staged.select(*keep, "probs", label_of(F.col("_pos"), labels).alias("predicted"),
                         F.element_at("probs", F.col("_pos")).alias("conf"))


def history_frame(spark: SparkSession, run_name: str, history: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(run_name, h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"]) for h in history],
        "run string, epoch int, loss double, accuracy double, val_loss double, val_accuracy double")


def save_bundle(spark: SparkSession, run: TrainedRun, bundle_dir: str, run_name: str) -> str:
    """Model, scaler statistics and label vocabulary saved together; a bundle of that name is replaced."""
    with new_version(spark, f"{bundle_dir}/{run_name}") as base:
        run.model.write().save(f"{base}/model")
        spark.createDataFrame([(i, m, s) for i, (m, s) in enumerate(zip(run.means, run.scales))],
                              "idx int, mean double, scale double").write.parquet(f"{base}/scaler")
        spark.createDataFrame([(i, l) for i, l in enumerate(run.labels)],
                              "label_id int, label string").write.parquet(f"{base}/labels")
    return base


def load_bundle(spark: SparkSession, bundle_dir: str, run_name: str):
    """(model, labels, means, scales) of the run saved last under that name; all parts must exist."""
    base = current_version(spark, f"{bundle_dir}/{run_name}")
    model = MultilayerPerceptronClassificationModel.load(f"{base}/model")
    sc = spark.read.parquet(f"{base}/scaler").orderBy("idx").collect()
    lb = spark.read.parquet(f"{base}/labels").orderBy("label_id").collect()
    return model, [r.label for r in lb], [r.mean for r in sc], [r.scale for r in sc]
