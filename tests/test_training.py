"""Corpus lines, splits, training runs and their quality reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postmood.operators.classifier import MissingLabelError
from postmood.operators.evaluation import accuracy, confusion_counts
from postmood.operators.splits import assign_folds, file_level_split, train_test_split
from postmood.plans import training
from postmood.plans.common import training_lines
from postmood.sources.corpus import corpus_lines, union_labeled


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, directory string, file_name string, content string")


def test_line_splitting(spark):
    files = _files(spark, [("pos/a", "pos", "a", "x \n\n y\r\nz\n"), ("pos/b", "pos", "b", ""),
                           ("pos/c", "pos", "c", "no break"), ("pos_half/a", "pos_half", "a", "x \n"),
                           ("pos/d", "pos", "d", "\n")])
    got = sorted((r["path"], r["line_no"], r["sentence"], r["label"]) for r in corpus_lines(files, "pos", 1.0).collect())
    assert got == [("pos/a", 0, "x ", 1.0), ("pos/a", 1, "", 1.0), ("pos/a", 2, " y", 1.0),
                   ("pos/a", 3, "z", 1.0), ("pos/c", 0, "no break", 1.0), ("pos/d", 0, "", 1.0)]


def test_union_keeps_duplicates_and_skips_half_sets(spark):
    files = _files(spark, [("pos/a", "pos", "a", "same\n"), ("neg/b", "neg", "b", "same\n"),
                           ("pos_half/a", "pos_half", "a", "same\n")])
    got = sorted((r["path"], r["label"]) for r in union_labeled(files).collect())
    assert got == [("neg/b", 0.0), ("pos/a", 1.0)]


def test_splits_are_complete_disjoint_and_sized(spark, small_dir):
    lines = training_lines(spark, small_dir)
    n = lines.count()
    split = train_test_split(lines)
    assert split.count() == n
    assert split.select("path", "line_no").distinct().count() == n
    train = split.where(F.col("split") == "train").count()
    assert abs(train - 0.7 * n) <= 3 * math.sqrt(0.21 * n) + 1
    again = train_test_split(lines.repartition(5))
    assert sorted(split.collect()) == sorted(again.collect())

    by_file = file_level_split(lines)
    sides = by_file.groupBy("path").agg(F.countDistinct("split").alias("k"))
    assert sides.where(F.col("k") > 1).count() == 0

    folds = assign_folds(lines)
    assert folds.groupBy("path").agg(F.countDistinct("fold").alias("k")).where(F.col("k") > 1).count() == 0


def test_random_mode_is_complete(spark, small_dir):
    lines = training_lines(spark, small_dir)
    split = train_test_split(lines, mode="random")
    assert split.count() == lines.count()
    assert split.select("path", "line_no").distinct().count() == lines.count()


def test_training_run(spark, small_dir, tmp_path):
    run = training.run_training(spark, small_dir, model_path=str(tmp_path / "m"))
    rows = run.lines.collect()
    assert len(rows) == training_lines(spark, small_dir).count()
    assert all((r["split"] == "train") == (r["prediction"] is None) for r in rows)
    acc = run.accuracy.first()
    test_rows = [r for r in rows if r["split"] == "test"]
    assert acc["test_rows"] == len(test_rows)
    assert acc["correct"] == sum(r["prediction"] == r["label"] for r in test_rows)
    cm = {(r["label"], r["prediction"]): r["rows"] for r in confusion_counts(run.lines).collect()}
    assert len(cm) == 4 and sum(cm.values()) == len(test_rows)
    assert (cm[(0.0, 0.0)] + cm[(1.0, 1.0)]) / len(test_rows) == pytest.approx(acc["accuracy"])
    assert (tmp_path / "m").exists()


def test_accuracy_without_test_rows_is_null(spark):
    df = spark.createDataFrame([("train", 1.0, None)], "split string, label double, prediction double")
    assert accuracy(df).first()["accuracy"] is None


def test_training_fails_clearly_on_one_label(spark, tmp_path):
    from postmood.operators.classifier import fit_sentiment_model
    files = _files(spark, [("pos/a", "pos", "a", "good\nfine\n")])
    with pytest.raises(MissingLabelError):
        fit_sentiment_model(union_labeled(files))


def test_load_or_train_trains_only_when_absent(spark, small_dir, tmp_path):
    path = str(tmp_path / "saved")
    first = training.load_or_train_model(spark, small_dir, path)
    assert (tmp_path / "saved").exists()
    stamp = (tmp_path / "saved" / "metadata").stat().st_mtime
    second = training.load_or_train_model(spark, small_dir, path)
    assert (tmp_path / "saved" / "metadata").stat().st_mtime == stamp
    assert first.stages[2].theta.toArray().tolist() == second.stages[2].theta.toArray().tolist()


def test_cross_validation_reports_accuracy_by_fold(spark, small_dir, tmp_path):
    rows = training.cross_validated_accuracy(spark, small_dir, str(tmp_path)).collect()
    assert len(rows) == training_lines(spark, small_dir).count()
    assert {len({r.fold for r in rows if r.path == path}) for path in {r.path for r in rows}} == {1}
    reported = {r.fold if "fold" in r else None: (r.rows, r.accuracy) for r in spark.read.json(f"{tmp_path}/accuracy").collect()}
    for fold in [None, *range(5)]:
        right = [r.label == r.prediction for r in rows if fold in (None, r.fold)]
        assert reported[fold][0] == len(right) and reported[fold][1] == pytest.approx(sum(right) / len(right))
    assert len(reported) == 6


def test_reading_a_corpus_directory(spark, tmp_path):
    from postmood.sources.corpus import read_corpus_directory
    pos = tmp_path / "pos"
    (pos / "nested").mkdir(parents=True)
    (pos / "a.txt").write_bytes(b"x \n\n y\r\nz\n")
    (pos / "b.txt").write_bytes(b"")
    (pos / "nested" / "c.txt").write_bytes(b"hidden\n")
    files = read_corpus_directory(spark, str(tmp_path), "pos")
    got = {r["path"]: r["content"] for r in files.collect()}
    assert got == {"pos/a.txt": "x \n\n y\r\nz\n", "pos/b.txt": ""}
    lines = sorted((r["line_no"], r["sentence"]) for r in corpus_lines(files, "pos", 1.0).collect())
    assert lines == [(0, "x "), (1, ""), (2, " y"), (3, "z")]
    assert read_corpus_directory(spark, str(tmp_path), "neg").count() == 0


def test_training_from_text_files(spark, tmp_path):
    from postmood.sources.corpus import read_corpus
    for d, lines in (("pos", ["good film", "great fun", "loved it"]), ("neg", ["bad film", "awful", "hated it"])):
        (tmp_path / d).mkdir()
        for i, text in enumerate(lines):
            (tmp_path / d / f"r{i}.txt").write_text(text + "\n" + text + " again\n")
    run = training.run_training(spark, None, model_path=str(tmp_path / "m"), corpus=read_corpus(spark, str(tmp_path)))
    assert run.lines.count() == 12
    assert (tmp_path / "m" / "metadata").exists()
