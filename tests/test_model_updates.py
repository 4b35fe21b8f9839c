import os
import tempfile

from pyspark.sql import functions as F

from signlake.operators import ingest as ing
from signlake.operators import train as tr
from signlake.operators.train import TrainConfig
from signlake.plans import fingerspelling, ingest, model_updates, models
from signlake.plans.feature_tables import read_feature_table
from signlake.session import fresh_subdir
from signlake.sources.csv_files import write_landmark_csv
from signlake.sources.tables import CAPTURE_FRAMES_SCHEMA, read_table
from signlake.sources.versions import current_version, published_versions
from signlake.streaming import recognition
from signlake.streaming.jobs import read_stream
from signlake.streaming.keyed_state import read_folds, run_folds

QUICK = TrainConfig(hidden=(8,), max_epochs=2, iters_per_epoch=5)


def test_image_tree_lists_as_its_stored_listing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ["a/1.jpg", "a/2.PNG", "B/3.Jpeg", "B/notes.txt", "{/4.jpg", "B/deep/5.jpg", "6.jpg", "C x/7 é.png"]
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as file:
            file.write("made-up content")
    got = ingest.image_manifest(spark, "", root)
    listing = spark.createDataFrame([(f"file:{root}/{name}",) for name in names], "path string")
    want = ing.image_manifest(listing)
    assert {(r.label, r.file_name) for r in got.collect()} == {("A", "1.jpg"), ("A", "2.PNG"), ("B", "3.Jpeg"), ("C X", "7 é.png")}
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_images_become_three_models(spark, small_dir):
    out = fresh_subdir(spark, "image-models")
    extract = lambda **source: model_updates.images_to_models(spark, small_dir, ("extract",), QUICK, out, **source)
    assert extract().isEmpty()
    raw = spark.read.parquet(current_version(spark, f"{out}/raw"))
    images = ingest.extraction_yield(spark, small_dir).where("label is null").first().ok
    assert raw.count() == raw.select("sample_id").distinct().count() == images
    csv = fresh_subdir(spark, "csv")
    write_landmark_csv(raw, csv)
    extract(csv_path=csv)
    again = spark.read.parquet(current_version(spark, f"{out}/raw")).select(raw.columns)
    assert len(published_versions(spark, f"{out}/raw")) == 2 and again.exceptAll(raw).isEmpty() and again.count() == images
    summary = model_updates.images_to_models(spark, small_dir, ("features", "train"), QUICK, out).collect()
    assert [(r.run, r.features, r.samples) for r in summary] == [
        ("img_raw", 144, images), ("img_kinematic", 182, images), ("img_angles_only", 38, images)]
    tr.load_bundle(spark, f"{out}/bundles", "img_kinematic")


def test_a_refreshed_model_never_saw_the_rows_it_is_compared_on(spark, small_dir, monkeypatch):
    out, prepared, run = fresh_subdir(spark, "refresh"), [], tr.train_run

    def watched(*args, **kwargs):
        prepared.append(run(*args, **kwargs))
        return prepared[-1]

    monkeypatch.setattr(tr, "train_run", watched)
    got = model_updates.refresh_letter_model(spark, small_dir, out, QUICK)
    test_rows = {r.sample_id for r in prepared[0].prepared.where("split = 'test'").collect()}
    new = {r.sample_id: r.split for r in prepared[1].prepared.collect()}
    assert {r.sample_id for r in got.collect()} == test_rows == {i for i, split in new.items() if split == "test"}
    assert got.where("not (old_conf > 0 and old_conf <= 1 and new_conf > 0 and new_conf <= 1)").isEmpty()
    old, recorded = read_table(spark, small_dir, "landmark_rows"), ing.capture_labelled_samples(read_table(spark, small_dir, "recording_frames"))
    raw = spark.read.parquet(current_version(spark, f"{out}/raw"))
    assert raw.count() == raw.select("sample_id").distinct().count() == old.count() + recorded.count() > old.count()
    assert read_feature_table(spark, f"{out}/feature-tables", "kinematic").count() == raw.count()
    assert len(published_versions(spark, f"{out}/bundles/letters")) == 2
    assert all(spark.read.parquet(f"{out}/reports/{n}/history").count() == 2 for n in (1, 2))


def test_typed_text_follows_from_letters_and_keys(spark, small_dir):
    """With a low threshold and a short hold, so that a quickly trained model types much."""
    base = fresh_subdir(spark, "typing")
    models.train_classifier(spark, models._sample_features(spark, small_dir, "angles_only"), "angles_only", QUICK, base, "letters")
    frames = read_stream(spark, small_dir, "capture_frames", CAPTURE_FRAMES_SCHEMA)
    stream = recognition.typing_stream(frames, tr.load_bundle(spark, base, "letters"), threshold=0.0, hold=2)
    run_folds(stream, f"{base}/out", f"{base}/checkpoint")
    typed = read_folds(spark, f"{base}/out", "session_id").drop("_at").cache()
    live = read_table(spark, small_dir, "capture_frames").dropDuplicates(["session_id", "frame_no"])
    assert typed.count() == typed.select("session_id", "frame_no").distinct().count() == live.count()
    no_hand = live.where("left_hand is null and right_hand is null").select("session_id", "frame_no")
    assert no_hand.join(typed, ["session_id", "frame_no"]).where("letter is not null or conf <> 0").isEmpty()
    rows = live.select("session_id", "frame_no", "key").join(typed, ["session_id", "frame_no"]).select(
        "session_id", "frame_no", F.expr("if(letter rlike '^[A-Z]$', letter, null)").alias("gated_letter"),
        F.col("letter").isNotNull().alias("has_hand"), "key")
    want = {r.session_id: r.text for r in fingerspelling.final_texts(rows, hold=2).collect()}
    last = typed.groupBy("session_id").agg(F.max_by("text", "frame_no").alias("text"))
    assert {r.session_id: r.text for r in last.collect()} == want and any(want.values())
