import logging

import pytest
from pyspark.sql import functions as F

from signlake.functions.landmarks import coordinate_columns
from signlake.operators import features as feat
from signlake.plans import feature_tables, ingest
from signlake.session import fresh_subdir
from signlake.sources.csv_files import read_landmark_csv, write_landmark_csv
from signlake.sources.tables import read_table
from signlake.sources.versions import new_version
from signlake.streaming import jobs


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_collected_table_holds_every_sample_once(spark, small_dir):
    raw_dir = fresh_subdir(spark, "raw")
    got = ingest.collect_raw_landmarks(spark, small_dir, raw_dir)
    by_source = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert by_source["kaggle_hand_landmarks"] == read_table(spark, small_dir, "hand_import").count()
    assert by_source["asl_img"] == ingest.extraction_yield(spark, small_dir).where("label is null").first().ok
    assert by_source["webcam"] > 0
    assert got.select("sample_id").distinct().count() == got.count() == sum(by_source.values())
    assert set(coordinate_columns()) < set(read_table(spark, raw_dir, "landmark_rows").columns)


def test_import_takes_ids_above_those_in_use(spark, small_dir):
    in_use = read_table(spark, small_dir, "landmark_rows").agg(F.max("sample_id")).first()[0]
    assert ingest.import_external_landmarks(spark, small_dir).agg(F.min("sample_id")).first()[0] > in_use
    counts = ingest.import_external_landmarks(spark, small_dir, dry_run=True)
    assert counts.agg(F.sum("n")).first()[0] == read_table(spark, small_dir, "hand_import").count()


def test_feature_tables_are_stored(spark, small_dir):
    out = fresh_subdir(spark, "features")
    got = feature_tables.build_kinematic_tables(spark, small_dir, out)
    kinematic, angles = (feature_tables.read_feature_table(spark, out, name) for name in ("kinematic", "angles"))
    rows = read_table(spark, small_dir, "landmark_rows").count()
    assert (len(kinematic.columns), len(angles.columns)) == (185, 41)
    assert kinematic.count() == angles.count() == got.count() == rows


def test_rebuilt_tables_replace_the_old_ones_at_once(spark, small_dir):
    out = fresh_subdir(spark, "features")
    raw = read_table(spark, small_dir, "landmark_rows").orderBy("sample_id")
    with pytest.raises(FileNotFoundError):
        feature_tables.read_feature_table(spark, out)
    feature_tables.write_feature_tables(raw.limit(50), out)
    reader = feature_tables.read_feature_table(spark, out, "angles")
    with pytest.raises(RuntimeError), new_version(spark, out) as version:  # a build that fails half-way
        raw.limit(1).write.parquet(f"{version}/angles")
        raise RuntimeError
    assert feature_tables.read_feature_table(spark, out, "angles").count() == 50
    feature_tables.write_feature_tables(raw.limit(70), out)
    assert reader.count() == 50
    assert feature_tables.read_feature_table(spark, out, "angles").count() == 70


def test_missing_pose_columns_are_zeros_with_a_warning(spark, small_dir, caplog):
    raw = read_table(spark, small_dir, "landmark_rows").limit(5)
    hands = raw.drop(*[c for c in raw.columns if c.startswith("pose_")])
    with caplog.at_level(logging.WARNING):
        got = feat.landmark_arrays(feature_tables.with_pose(hands))
    assert "18 pose columns" in caplog.text
    assert got.first().pose == [0.0] * 18


def test_csv_keeps_odd_text_and_numbers(spark):
    # Made-up labels with everything that CSV files tend to lose.
    labels = [" a\t", 'say "hi", \\"', "two\nlines\r\nhere", "NA", "null", "é字", "#", "\\", "", None]
    rows = [(i, label, [0.1 + 0.2, -0.0, 5e-324, float("nan"), None][i % 5]) for i, label in enumerate(labels)]
    path = fresh_subdir(spark, "csv")
    write_landmark_csv(spark.createDataFrame(rows, "sample_id long, label string, lh_x0 double").select("lh_x0", "label", "sample_id"), path)
    got = {r.sample_id: (r.label, repr(r.lh_x0)) for r in read_landmark_csv(spark, path).collect()}
    assert got == {i: (label or None, repr(None if x != x else x)) for i, label, x in rows}


def test_csv_files_with_columns_in_any_order(spark):
    folder = fresh_subdir(spark, "csv orders")
    schema = "sample_id long, label string, lh_x0 double"
    write_landmark_csv(spark.createDataFrame([(1, "A", 0.5)], schema), f"{folder}/set=a b")
    write_landmark_csv(spark.createDataFrame([(2, "B", 0.25)], schema).select("lh_x0", "sample_id", "label"), f"{folder}/set=c")
    write_landmark_csv(spark.createDataFrame([(3, "C")], "sample_id long, label string"), f"{folder}/set=d")
    got = read_landmark_csv(spark, f"{folder}/*")
    assert {(r.sample_id, r.label, r.lh_x0) for r in got.collect()} == {(1, "A", 0.5), (2, "B", 0.25), (3, "C", None)}


def test_missing_csv_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_landmark_csv(spark, str(tmp_path / "absent"))


def test_live_texts_equal_the_final_ones(spark, small_dir):
    from signlake.plans import fingerspelling
    got = jobs.stream_session_texts(spark, small_dir)
    want = fingerspelling.assemble_text(spark, small_dir)
    assert same_rows(got.select(*want.columns), want)
