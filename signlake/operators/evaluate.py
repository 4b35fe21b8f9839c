"""Classification evaluation over (actual, predicted) items: dense
confusion grid, per-class report and headline metrics.

The label set is every value seen as actual or predicted. It is a class
vocabulary (bounded by the number of classes, not by the number of items), so
it is gathered into one small array to build the dense grid by two explodes.
Item counts are pre-aggregated per (actual, predicted) pair before any of
that, so the work over the items is one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(items: DataFrame) -> DataFrame:
    """(actual, predicted, n) for the pairs that occur."""
    return items.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(items: DataFrame) -> DataFrame:
    """Dense actual x predicted counts over the label set, zeros included."""
    pairs = pair_counts(items)
    labels = (pairs.select(F.explode(F.array("actual", "predicted")).alias("l")).distinct()
              .agg(F.collect_list("l").alias("ls")))
    grid = labels.select(F.explode("ls").alias("actual"), "ls").select(
        "actual", F.explode("ls").alias("predicted"))
    out = grid.join(pairs, ["actual", "predicted"], "left")
    return out.select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class(items: DataFrame) -> DataFrame:
    """label, tp, predicted count and support for every label in the set."""
    pairs = pair_counts(items)
    sides = pairs.select(
        F.explode(F.array(
            F.struct(F.col("actual").alias("label"), F.col("n").alias("support"), F.lit(0).cast("long").alias("pred"),
                     F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).alias("tp")),
            F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("support"),
                     F.col("n").alias("pred"), F.lit(0).cast("long").alias("tp")),
        )).alias("s")).select("s.*")
    return sides.groupBy("label").agg(F.sum("support").alias("support"), F.sum("pred").alias("pred"),
                                      F.sum("tp").alias("tp"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _summary(name, p, r, f):
    return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                    F.col("n").alias("support"))


def classification_report(items: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support (0/0 is 0), then 'accuracy',
    'macro avg' and 'weighted avg' rows. Values are not rounded."""
    pc = per_class(items)
    p = _ratio(F.col("tp"), F.col("pred"))
    r = _ratio(F.col("tp"), F.col("support"))
    classes = pc.select("label", p.alias("precision"), r.alias("recall"), "support", "tp")
    classes = classes.withColumn(
        "f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    totals = classes.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("hits"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _ratio(F.col("hits"), F.col("n")).alias("f1"),
                 F.col("n").alias("support")),
        _summary("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        _summary("weighted avg", _ratio(F.col("wp"), F.col("n")), _ratio(F.col("wr"), F.col("n")),
                 _ratio(F.col("wf"), F.col("n"))),
    )).alias("s")).select("s.*")
    cols = ["label", "precision", "recall", "f1", "support"]
    return classes.select(*cols).unionByName(summary.select(*cols)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def classification_metrics(items: DataFrame, digits: int = 4) -> DataFrame:
    """One row: accuracy, macro precision / recall / F1, weighted F1 and the
    item count, rounded half-to-even to ``digits``."""
    rep = classification_report(items)
    row = rep.groupBy().pivot("label", ["accuracy", "macro avg", "weighted avg"]).agg(
        F.first("precision").alias("p"), F.first("recall").alias("r"), F.first("f1").alias("f"),
        F.first("support").alias("s"))
    return row.select(
        F.bround(F.col("accuracy_f"), digits).alias("accuracy"),
        F.bround(F.col("macro avg_p"), digits).alias("precision_macro"),
        F.bround(F.col("macro avg_r"), digits).alias("recall_macro"),
        F.bround(F.col("macro avg_f"), digits).alias("f1_macro"),
        F.bround(F.col("weighted avg_f"), digits).alias("f1_weighted"),
        F.col("accuracy_s").cast("long").alias("n_items"),
    )
