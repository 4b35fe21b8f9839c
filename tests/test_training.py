import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from signlake.operators import falling_rate
from signlake.operators.folds import PlateauSchedule
from signlake.operators.train import TrainConfig, _epoch_metrics, _vectors, train_run
from signlake.plans import models
from signlake.session import fresh_subdir
from signlake.sources.csv_files import write_landmark_csv
from signlake.sources.tables import read_table
from signlake.sources.versions import current_version, published_versions

QUICK = TrainConfig(hidden=(8,), max_epochs=2, iters_per_epoch=5)


def test_best_run_is_the_first_of_the_highest(spark):
    rows = [("a", 0.5), ("b", 0.9), ("c", 0.9)]
    assert models.best_run(spark.createDataFrame(rows, "run string, f1_weighted double").coalesce(1)) == "b"


def test_each_trained_run_leaves_its_history(spark, small_dir):
    out = fresh_subdir(spark, "runs")
    summary = models.run_feature_sets(spark, [("source_kaggle", lambda: models._external_rows(spark, small_dir))], QUICK, out)
    rows = spark.read.parquet(f"{out}/reports/history").orderBy("epoch").collect()
    assert [(r.run, r.epoch) for r in rows] == [("source_kaggle", 1), ("source_kaggle", 2)]
    assert all(0 <= r.accuracy <= 1 and r.loss >= (1 - r.accuracy) * math.log(2) for r in rows)
    assert models.best_run(summary) == "source_kaggle"


def test_chain_without_training_has_no_summary_yet(spark, small_dir):
    out = fresh_subdir(spark, "chain")
    assert models.landmarks_to_models(spark, small_dir, ("import",), QUICK, out).isEmpty()
    raw = spark.read.parquet(current_version(spark, f"{out}/raw"))
    assert raw.count() == read_table(spark, small_dir, "hand_import").count()


def test_a_stopped_chain_goes_on_where_it_was(spark, small_dir, monkeypatch):
    out, csv = fresh_subdir(spark, "chain"), fresh_subdir(spark, "csv")
    write_landmark_csv(read_table(spark, small_dir, "hand_import"), csv)
    train, trained = models.train_classifier, []

    def stop_at_the_second(spark, data, name, *args, **kwargs):
        if len(trained) == 1:
            raise InterruptedError
        trained.append(name)
        return train(spark, data, name, *args, **kwargs)

    monkeypatch.setattr(models, "train_classifier", stop_at_the_second)
    with pytest.raises(InterruptedError):
        models.landmarks_to_models(spark, small_dir, cfg=QUICK, out=out, csv_path=csv)
    finished = {folder: published_versions(spark, f"{out}/{folder}") for folder in ("raw", "feature-tables", "summary/raw")}
    trained.append("stopped")
    summary = models.landmarks_to_models(spark, small_dir, cfg=QUICK, out=out, csv_path=csv, resume=True)
    assert [r.run for r in summary.collect()] == ["raw", "kinematic", "angles_only"]
    assert trained == ["raw", "stopped", "kinematic", "angles_only"]
    assert finished == {folder: published_versions(spark, f"{out}/{folder}") for folder in finished}


def test_every_live_signer_is_scored_by_a_model_of_others(spark, small_dir):
    got = models.signer_holdout(spark, small_dir, QUICK)
    live = read_table(spark, small_dir, "landmark_rows").where("source = 'webcam' and trim(label) <> ''")
    assert got.count() == live.count() == got.select("sample_id").distinct().count()
    assert got.where("predicted is null or conf <= 0 or conf > 1").isEmpty()


def test_a_lone_signer_gets_no_prediction(spark, small_dir):
    folder = fresh_subdir(spark, "lone-signer")
    raw = read_table(spark, small_dir, "landmark_rows").where("source = 'webcam'").withColumn("user_id", F.lit("only"))
    raw.write.parquet(f"{folder}/landmark_rows.parquet")
    got = models.signer_holdout(spark, folder, QUICK)
    assert got.count() > 0 and got.where("predicted is not null or conf is not null").isEmpty()


def test_an_epoch_takes_few_jobs(spark):
    # Made-up rows of three classes.
    rows = [(i, "ABC"[i % 3], [float(i % 3), float(i % 7)]) for i in range(300)]
    samples, jobs = spark.createDataFrame(rows, "sample_id long, label string, features array<double>"), []
    for epochs in (1, 5):
        spark.sparkContext.setJobGroup(f"epochs-{epochs}", "")
        run = train_run(spark, samples, 2, TrainConfig(hidden=(8, 4), max_epochs=epochs))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"epochs-{epochs}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert run.epochs == 5 and jobs[1] - jobs[0] <= 4 * 6
    assert _epoch_metrics(run.model, _vectors(run.prepared))["validation"] == pytest.approx(
        (run.history[run.best_epoch - 1]["val_loss"], run.history[run.best_epoch - 1]["val_accuracy"]))


def test_an_epoch_is_measured_while_the_next_one_runs(spark):
    # Made-up rows of three classes.
    rows = [(i, "validation" if i % 5 == 0 else "train", [float(i % 3), float(i % 7)], i % 3) for i in range(300)]
    prepared, jobs = spark.createDataFrame(rows, "sample_id long, split string, features array<double>, label_id int"), []
    for epochs in (1, 5):
        spark.sparkContext.setJobGroup(f"measured-{epochs}", "")
        model, history, best = falling_rate.fit_in_batches(prepared, (2, 4, 3), max_epochs=epochs)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"measured-{epochs}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(history) == 5 and jobs[1] - jobs[0] <= 4 * 2
    data = _vectors(prepared)
    assert _epoch_metrics(model, data)["train"] == pytest.approx((history[best - 1]["loss"], history[best - 1]["accuracy"]))


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(3)
    sizes, x, y = (4, 3, 5), rng.normal(size=(7, 4)), rng.integers(0, 5, 7)
    weights = rng.normal(size=4 * 3 + 3 + 3 * 5 + 5)
    loss = lambda w: -falling_rate._forward(w, sizes, x)[1][np.arange(7), y].mean()
    steps = np.eye(len(weights)) * 1e-6
    expected = [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps]
    assert falling_rate.gradient(weights, sizes, x, y) == pytest.approx(expected, abs=1e-7)


def test_the_rate_falls_as_its_schedule_says(spark):
    # Made-up rows: two classes apart in the first of three features, the validation rows with noise.
    rng = np.random.default_rng(5)
    rows = [(i, "train" if i % 4 else "validation", [float(i % 2) * 2 - 1 + rng.normal() * (1 if i % 4 else 3), rng.normal(), 0.0], i % 2)
            for i in rng.permutation(600).tolist()]
    prepared = spark.createDataFrame(rows, "sample_id long, split string, features array<double>, label_id int")
    schedule = lambda: PlateauSchedule(lr=0.05)
    model, history, best = falling_rate.fit_with_falling_rate(prepared, 3, 2, hidden=8, max_epochs=30, schedule=schedule())
    state, rates = schedule().start((0,)), []
    for h in history:
        rates.append(schedule().step(state, falling_rate.Epoch(h["epoch"], h["val_loss"]))[0][2])
    assert [h["lr"] for h in history] == rates and rates[-1] < 0.05
    losses = [h["val_loss"] for h in history]
    assert best == losses.index(min(losses)) + 1 and len(history) in (30, best + 5)
    assert min(h["loss"] for h in history) < math.log(2)
    data = prepared.where("split <> 'test'").select("split", array_to_vector("features").alias("fv"), F.col("label_id").cast("double").alias("y"))
    assert _epoch_metrics(model, data)["validation"] == pytest.approx((min(losses), history[best - 1]["val_accuracy"]))
    _, alone, last = falling_rate.fit_with_falling_rate(prepared.where("split = 'train'"), 3, 2, hidden=8, max_epochs=7)
    assert last == 7 and [(h["lr"], h["val_loss"]) for h in alone] == [(0.001, None)] * 7
