"""Training, comparison and scoring jobs for letter and phrase classifiers."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.functions.landmarks import external_hand_columns
from signlake.operators import evaluate as ev
from signlake.operators import features as feat
from signlake.operators import ingest as ing
from signlake.operators import prepare as prep
from signlake.operators import train as tr
from signlake.operators.falling_rate import fit_with_falling_rate
from signlake.operators.sequences import FEATURE_WIDTH
from signlake.plans import sequences as seqplans
from signlake.plans.feature_tables import read_feature_table, write_feature_tables
from signlake.session import fresh_subdir
from signlake.sources.csv_files import read_landmark_csv
from signlake.sources.tables import read_table, table_exists
from signlake.sources.versions import current_version, new_version, published_versions

log = logging.getLogger(__name__)

DEFAULT = tr.TrainConfig()


def _sample_features(spark, data_dir, feature_set):
    samples = feat.landmark_arrays(read_table(spark, data_dir, "landmark_rows"))
    return feat.featurize(samples, feature_set).select("sample_id", "label", "features")


def _test_predictions(run: tr.TrainedRun, id_col: str = "sample_id") -> DataFrame:
    test = run.prepared.where(F.col("split") == "test")
    return tr.score(run.model, run.labels, test, [id_col, "label"]).select(id_col, "label", "predicted", "conf")


def _standardised(rows: DataFrame, means: list[float], scales: list[float]) -> DataFrame:
    """Features scaled as in training; missing ones become the training mean."""
    return prep.apply_standardize(rows, means, scales).withColumn(
        "features", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))


def train_classifier(spark: SparkSession, rows: DataFrame, feature_set: str, cfg: tr.TrainConfig = DEFAULT,
                     bundle_dir: str | None = None, run_name: str | None = None,
                     report_dir: str | None = None, test_ids: DataFrame | None = None) -> tuple[tr.TrainedRun, DataFrame]:
    """Train one run on (sample_id, label, features) rows; optionally save its
    bundle, per-epoch history, confusion matrix and per-class report.

    ``test_ids`` names the test rows; by default they are drawn per label."""
    run = tr.train_run(spark, rows, feat.FEATURE_WIDTHS[feature_set], cfg, test_ids=test_ids)
    preds = _test_predictions(run)
    name = run_name or feature_set
    if bundle_dir:
        tr.save_bundle(spark, run, bundle_dir, name)
    if report_dir:
        tr.history_frame(spark, name, run.history).write.mode("append").parquet(f"{report_dir}/history")
        items = preds.select(F.col("label").alias("actual"), "predicted")
        ev.confusion_matrix(items).write.parquet(f"{report_dir}/{name}/confusion")
        ev.classification_report(items).write.parquet(f"{report_dir}/{name}/report")
    return run, preds


def train_letter_classifier(spark: SparkSession, data_dir: str, feature_set: str = "angles_only",
                            cfg: tr.TrainConfig = DEFAULT) -> DataFrame:
    """Held-out test rows of a letter classifier: label, predicted, conf."""
    out = fresh_subdir(spark, "letter-model")
    _, preds = train_classifier(spark, _sample_features(spark, data_dir, feature_set), feature_set, cfg,
                                bundle_dir=f"{out}/bundles", report_dir=f"{out}/reports")
    return preds


def _summary_row(run_name, width, samples, preds: DataFrame, epochs, seconds):
    m = ev.classification_metrics(preds.select(F.col("label").alias("actual"), "predicted")).first()
    metrics = (m.accuracy, m.precision_macro, m.recall_macro, m.f1_macro, m.f1_weighted)
    return (run_name, width, samples, *(metrics if m.n_items else [None] * 5), epochs, round(seconds, 3))


SUMMARY_SCHEMA = ("run string, features int, samples long, accuracy double, precision_macro double, "
                  "recall_macro double, f1_macro double, f1_weighted double, epochs int, train_time_s double")


def _external_rows(spark, data_dir):
    ext = read_table(spark, data_dir, "hand_import")
    cols = external_hand_columns("left") + external_hand_columns("right")
    present = set(ext.columns)
    feats = F.array(*[F.col(c).cast("double") if c in present else F.lit(0.0) for c in cols])
    return ext.select((F.monotonically_increasing_id()).alias("sample_id"), F.col("target").alias("label"),
                      F.transform(feats, lambda v: F.nanvl(v, F.lit(None).cast("double"))).alias("features"))


def run_feature_sets(spark: SparkSession, runs: list[tuple[str, callable]], cfg: tr.TrainConfig,
                     out: str, resume: bool = False, prefix: str = "") -> DataFrame:
    """Train one model per (feature set, row loader) and summarise each run.

    Runs are named for their feature set, after ``prefix``. With ``resume``, a feature set that has its summary in ``out`` already is not trained again."""
    done = []
    for name, loader in runs:
        run_name = prefix + name
        summary = f"{out}/summary/{run_name}"
        if resume and published_versions(spark, summary):
            done.append(summary)
            continue
        t0 = time.time()
        data = loader()
        if data is None:
            continue
        run, preds = train_classifier(spark, data, name, cfg, bundle_dir=f"{out}/bundles", run_name=run_name,
                                      report_dir=f"{out}/reports")
        samples = run.prepared.count()
        row = _summary_row(run_name, feat.FEATURE_WIDTHS[name], samples, preds, run.epochs, time.time() - t0)
        with new_version(spark, summary) as version:
            spark.createDataFrame([row], SUMMARY_SCHEMA).coalesce(1).write.parquet(version)
        done.append(summary)
    return read_summary(spark, done)


def read_summary(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The newest summary in each of these folders, one row per trained feature set, in their order."""
    rows = [spark.read.schema(SUMMARY_SCHEMA).parquet(current_version(spark, folder)).first() for folder in folders]
    return spark.createDataFrame([tuple(row) for row in rows], SUMMARY_SCHEMA).coalesce(1)


def best_run(summary: DataFrame) -> str | None:
    """Name of the run with the highest rounded weighted F1; the first one trained wins ties,
    and one without test rows loses to all others."""
    runs = summary.collect()  # one row per feature set, in training order
    return max(runs, key=lambda r: -1.0 if r.f1_weighted is None else r.f1_weighted).run if runs else None


def compare_feature_sets(spark: SparkSession, data_dir: str, cfg: tr.TrainConfig, out: str) -> DataFrame:
    """Train one model per feature set, store bundles, histories and summary below ``out``, and log the best run."""
    def loader(fs):
        def load():
            if fs == "source_kaggle":
                return _external_rows(spark, data_dir) if table_exists(spark, data_dir, "hand_import") else None
            if not table_exists(spark, data_dir, "landmark_rows"):
                return None
            return _sample_features(spark, data_dir, fs)
        return load

    runs = [(fs, loader(fs)) for fs in ("source_kaggle", "raw", "kinematic", "angles_only")]
    summary = run_feature_sets(spark, runs, cfg, out)
    log.info("best run: %s", best_run(summary))
    return summary


def feature_ablation(spark: SparkSession, data_dir: str, cfg: tr.TrainConfig = DEFAULT) -> DataFrame:
    """One summary row per feature set: external hand table ('source_kaggle')
    and the raw table's 'raw', 'kinematic' and 'angles_only' vectors."""
    return compare_feature_sets(spark, data_dir, cfg, fresh_subdir(spark, "ablation"))


def training_history(spark: SparkSession, data_dir: str, cfg: tr.TrainConfig = DEFAULT) -> DataFrame:
    """Loss and accuracy per epoch, on train and validation rows, of one run per feature set."""
    out = fresh_subdir(spark, "ablation")
    compare_feature_sets(spark, data_dir, cfg, out)
    return spark.read.parquet(f"{out}/reports/history")


HISTORY_SCHEMA = "epoch int, lr double, loss double, accuracy double, val_loss double, val_accuracy double"


def falling_rate_training(spark: SparkSession, data_dir: str, out: str | None = None, max_epochs: int = 50,
                          seed: int = 42) -> DataFrame:
    """Train the angles-only letter model with a learning rate that halves when
    validation loss stalls; returns rate, loss and accuracy per epoch.

    The best epoch's model and the history are kept below ``out``, by default a
    new shared folder. Without labelled samples there is nothing to train and no epoch."""
    out = out or fresh_subdir(spark, "falling-rate")
    prepared, labels, means, scales, path = tr.prepare_rows(spark, _sample_features(spark, data_dir, "angles_only"), seed)
    history = []
    if labels:
        model, history, best = fit_with_falling_rate(prepared, feat.FEATURE_WIDTHS["angles_only"], len(labels), seed=seed, max_epochs=max_epochs)
        tr.save_bundle(spark, tr.TrainedRun(model, labels, means, scales, history, len(history), best, path), out, "falling-rate")
    with new_version(spark, f"{out}/history") as version:
        spark.createDataFrame([tuple(h.values()) for h in history], HISTORY_SCHEMA).coalesce(1).write.parquet(version)
    return spark.read.parquet(version)


def signer_holdout(spark: SparkSession, data_dir: str, cfg: tr.TrainConfig = DEFAULT, groups: int = 3) -> DataFrame:
    """Recognise every live signer's samples by a model that never saw that signer.

    Signers are dealt into ``groups`` groups, each scored by a model trained on
    all other users. The first signer forms a group alone, so that with two or
    more signers no group holds them all. Without any other user there is no
    prediction. Returns sample_id, label, user_id, predicted, conf."""
    rows = feat.featurize(feat.landmark_arrays(read_table(spark, data_dir, "landmark_rows")), "angles_only",
                          ["sample_id", "label", "user_id", "source"])
    path = fresh_subdir(spark, "signer-features")
    prep.clean_labels(rows).drop("feature_set").write.parquet(path)
    rows = spark.read.parquet(path)
    live = rows.where(F.col("source") == "webcam")
    first = live.agg(F.min("user_id").alias("u")).first().u
    group = F.when(F.col("user_id") == F.lit(first), 0).otherwise(1 + F.pmod(F.xxhash64("user_id"), F.lit(groups - 1)))
    signers = live.select("user_id", group.alias("group")).distinct()
    scored = None
    for number in range(groups):
        held_out = signers.where(F.col("group") == number).select("user_id")
        test = live.join(held_out, "user_id", "left_semi")
        others = rows.join(held_out, "user_id", "left_anti").select("sample_id", "label", "features")
        if test.isEmpty():
            continue
        if others.isEmpty():
            part = test.select("sample_id", "label", "user_id", F.lit(None).cast("string").alias("predicted"),
                               F.lit(None).cast("double").alias("conf"))
        else:
            run = tr.train_run(spark, others, feat.FEATURE_WIDTHS["angles_only"], cfg)
            part = tr.score(run.model, run.labels, _standardised(test, run.means, run.scales),
                            ["sample_id", "label", "user_id"]).drop("probs")
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return spark.createDataFrame([], "sample_id long, label string, user_id string, predicted string, conf double")
    out = fresh_subdir(spark, "signer-holdout")
    scored.write.parquet(out)
    scored = spark.read.parquet(out)
    share = F.avg((F.col("predicted") == F.col("label")).cast("double"))
    per_signer = scored.rollup("user_id").agg(F.count("*").alias("samples"), share.alias("accuracy"))
    for row in per_signer.orderBy("user_id").take(100):  # the row without a signer is the total
        log.info("held-out signer: %s", row.asDict())
    return scored


def detect_layout(df: DataFrame) -> str:
    """'external' for the two-hand import layout, 'raw' for the raw table."""
    cols = set(df.columns)
    if "target" in cols and "left_hand_x_0" in cols:
        return "external"
    if "label" in cols and "lh_x0" in cols:
        return "raw"
    raise ValueError("unrecognised landmark table layout")


def landmarks_to_models(spark: SparkSession, data_dir: str, phases: tuple[str, ...] = ("import", "features", "train"),
                        cfg: tr.TrainConfig = DEFAULT, out: str | None = None, resume: bool = False,
                        csv_path: str | None = None) -> DataFrame:
    """Import a landmark table, build feature tables, and train 'raw',
    'kinematic' and 'angles_only' models on the imported rows.

    The input is the external two-hand table or, with ``csv_path``, CSV files of
    either layout. Phases not selected read the earlier outputs from ``out``
    instead. A phase replaces what an earlier run left there; with ``resume`` it
    is left out if it was finished before, and so is every finished model, so that
    a run that was stopped goes on where it was."""
    out = out or fresh_subdir(spark, "chain")
    raw_dir, features_dir = f"{out}/raw", f"{out}/feature-tables"
    todo = [phase for phase, folder in (("import", raw_dir), ("features", features_dir))
            if phase in phases and not (resume and published_versions(spark, folder))]
    if "import" in todo:
        src = read_landmark_csv(spark, csv_path) if csv_path else read_table(spark, data_dir, "hand_import")
        if detect_layout(src) == "external":
            raw = ing.import_external_landmarks(src)
        else:
            raw = feat.landmark_arrays(src)
        with new_version(spark, raw_dir) as version:
            feat.unpack_landmark_columns(raw).write.parquet(version)
    return build_and_train(spark, out, "features" in todo, "train" in phases, cfg, resume)


def build_and_train(spark: SparkSession, out: str, build: bool, train: bool, cfg: tr.TrainConfig, resume: bool = False,
                    prefix: str = "") -> DataFrame:
    """The later phases of a chain whose raw landmark table lies in ``out``: feature
    tables, then 'raw', 'kinematic' and 'angles_only' models.

    What is not asked for is read as it was left there. Returns the models' summary."""
    raw_dir, features_dir = f"{out}/raw", f"{out}/feature-tables"
    if build:
        write_feature_tables(spark.read.parquet(current_version(spark, raw_dir)), features_dir)
    if not train:
        summaries = [f"{out}/summary/{prefix}{name}" for name in ("raw", "kinematic", "angles_only")]
        return read_summary(spark, [folder for folder in summaries if published_versions(spark, folder)])
    raw, stored = spark.read.parquet(current_version(spark, raw_dir)), read_feature_table(spark, features_dir)
    if prep.clean_labels(raw.select("label")).isEmpty():
        log.warning("no labelled samples in %s; nothing to train", raw_dir)
        return read_summary(spark, [])
    loaders = {
        "raw": lambda: feat.featurize(feat.landmark_arrays(raw), "raw").drop("feature_set"),
        "kinematic": lambda: stored.select("sample_id", "label", F.concat("cn", "angles").alias("features")),
        "angles_only": lambda: stored.select("sample_id", "label", F.col("angles").alias("features")),
    }
    return run_feature_sets(spark, list(loaders.items()), cfg, out, resume, prefix)


def score_with_bundle(spark: SparkSession, samples: DataFrame, bundle_dir: str, run_name: str,
                      feature_set: str) -> DataFrame:
    """Score landmark samples with a saved bundle: probabilities, predicted
    label and confidence per row."""
    model, labels, means, scales = tr.load_bundle(spark, bundle_dir, run_name)
    vec = feat.featurize(samples, feature_set).select("sample_id", "features")
    scaled = prep.apply_standardize(vec, means, scales).withColumn(
        "features", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))
    return tr.score(model, labels, scaled, ["sample_id"]).select("sample_id", "probs", "predicted", "conf")


def score_batch(spark: SparkSession, data_dir: str, feature_set: str = "angles_only",
                cfg: tr.TrainConfig = DEFAULT) -> DataFrame:
    """Train a bundle on the raw table, then score every row of it with the
    loaded bundle."""
    out = fresh_subdir(spark, "score")
    train_classifier(spark, _sample_features(spark, data_dir, feature_set), feature_set, cfg,
                     bundle_dir=out, run_name=feature_set)
    samples = feat.landmark_arrays(read_table(spark, data_dir, "landmark_rows"))
    return score_with_bundle(spark, samples, out, feature_set, feature_set)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str, feature_set: str = "angles_only",
                           cfg: tr.TrainConfig = DEFAULT) -> DataFrame:
    """Save a trained bundle, load it back and score every raw row with both;
    ``same`` tells whether prediction and confidence agree."""
    out = fresh_subdir(spark, "bundle")
    run, _ = train_classifier(spark, _sample_features(spark, data_dir, feature_set), feature_set, cfg,
                              bundle_dir=out, run_name=feature_set)
    samples = feat.landmark_arrays(read_table(spark, data_dir, "landmark_rows"))
    vec = feat.featurize(samples, feature_set).select("sample_id", "features")
    scaled = prep.apply_standardize(vec, run.means, run.scales).withColumn(
        "features", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))
    before = tr.score(run.model, run.labels, scaled, ["sample_id"]).select(
        "sample_id", F.col("predicted").alias("predicted_before"), F.col("conf").alias("conf_before"))
    after = score_with_bundle(spark, samples, out, feature_set, feature_set).select(
        "sample_id", F.col("predicted").alias("predicted_after"), F.col("conf").alias("conf_after"))
    j = before.join(after, "sample_id")
    return j.withColumn("same", (F.col("predicted_before") == F.col("predicted_after"))
                        & (F.abs(F.col("conf_before") - F.col("conf_after")) < F.lit(1e-9)))


def train_clip_classifier(spark: SparkSession, data_dir: str, cfg: tr.TrainConfig = DEFAULT,
                          out: str | None = None) -> DataFrame:
    """Phrase classifier on flattened 30 x 182 clips; one row per test clip.

    The bundle ``clips`` and its reports go below ``out``, by default a new shared folder."""
    out = out or fresh_subdir(spark, "clip-model")
    ds = seqplans.clip_dataset(spark, data_dir, cfg.seed)
    rows = ds.select("clip_id", "label", "split", F.flatten("frames").alias("features"))
    prepared, labels, means, scales = _prepare_presplit(spark, rows)
    model, history, epochs, _ = tr.fit_mlp(prepared, 30 * FEATURE_WIDTH, len(labels), cfg)
    run = tr.TrainedRun(model, labels, means, scales, history, epochs)
    tr.save_bundle(spark, run, out, "clips")
    test = prepared.where(F.col("split") == "test")
    preds = tr.score(model, labels, test, ["clip_id", "label"]).select("clip_id", "label", "predicted", "conf")
    items = preds.select(F.col("label").alias("actual"), "predicted")
    ev.confusion_matrix(items).write.parquet(f"{out}/confusion")
    ev.classification_report(items).write.parquet(f"{out}/report")
    return preds


def _prepare_presplit(spark, rows: DataFrame):
    """Encode labels and standardise with training-split statistics for rows
    that already carry a split. There is no validation split, so training
    stops on the training loss; held-out clips are only scored."""
    labels = [r.label for r in prep.encode_labels(rows).orderBy("label_id").select("label").collect()]
    lookup = spark.createDataFrame([(l, i) for i, l in enumerate(labels)], "label string, label_id int")
    enc = rows.join(lookup, "label")
    stats = prep.standardize_stats(enc.where(F.col("split") == "train")).orderBy("idx").collect()
    means = [float(r.mean) if r.mean is not None else 0.0 for r in stats]
    scales = [float(r.scale) for r in stats]
    scaled = prep.apply_standardize(enc, means, scales).withColumn(
        "features", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))
    path = fresh_subdir(spark, "clips-prepared")
    scaled.select("clip_id", "label", "label_id", "split", "features").write.parquet(path)
    return spark.read.parquet(path), labels, means, scales
