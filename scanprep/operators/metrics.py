"""Classifier evaluation over scored samples, per training run and split.

Per-row work (softmax, argmax, ranks) is array expressions in the JVM. Every
metric then reduces to counts per (run, split, class) or (run, split, target,
pred): at most K^2 rows per group leave the map side, whatever the number of
samples. Dense class grids come from ``sequence(0, K-1)`` exploded per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions import scores as Sc

GROUP = ["run_id", "split"]
NUM_CLASSES = 20


def predict_class(scores: DataFrame) -> DataFrame:
    """Softmax probabilities and the first class with the highest logit."""
    return scores.select(
        "sample_id", "run_id", "split", "target", Sc.softmax("logits").alias("probs"), Sc.argmax("logits").alias("pred")
    )


def scored(scores: DataFrame) -> DataFrame:
    """Rows that have logits, with ``pred``."""
    return scores.where(F.col("logits").isNotNull()).withColumn("pred", Sc.argmax("logits"))


def one_hot(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Indicator vectors of target and prediction, and the target decoded back."""
    pred = Sc.argmax("logits")
    t1 = Sc.one_hot("target", num_classes)
    return scores.select(
        "sample_id",
        t1.alias("target_one_hot"),
        Sc.one_hot(pred, num_classes).alias("pred_one_hot"),
        Sc.decode_one_hot(t1).alias("target_decoded"),
    )


def cross_entropy(scores: DataFrame) -> DataFrame:
    """Mean of logsumexp(logits) - logits[target] per run and split."""
    ok = scores.where(
        F.col("logits").isNotNull() & (F.col("target") >= 0) & (F.col("target") < F.size("logits"))
    )
    loss = Sc.log_sum_exp("logits") - F.get("logits", F.col("target")).cast("double")
    return ok.groupBy(*GROUP).agg(F.avg(loss).alias("loss"), F.count(F.lit(1)).alias("n"))


def _class_grid(groups: DataFrame, num_classes: int, name: str = "class_id", keep: list[str] | None = None) -> DataFrame:
    """Each (run, split) row repeated for class ids 0..K-1 in column ``name``."""
    ids = F.explode(F.sequence(F.lit(0), F.lit(num_classes - 1))).alias(name)
    return groups.select(*GROUP, *(keep or []), ids)


def pair_counts(scores: DataFrame) -> DataFrame:
    """Scored rows per (run, split, target, pred): one pass, at most K^2 rows per group."""
    return scored(scores).groupBy(*GROUP, "target", "pred").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Dense K x K counts per run and split, with each true class's row shares."""
    counts = pair_counts(scores)
    groups = counts.select(*GROUP).distinct()
    grid = _class_grid(_class_grid(groups, num_classes, "target"), num_classes, "pred", keep=["target"])
    dense = grid.join(counts, [*GROUP, "target", "pred"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    row_total = F.sum("n").over(Window.partitionBy(*GROUP, "target"))
    return dense.select(
        *GROUP,
        "target",
        "pred",
        "n",
        F.coalesce(F.try_divide(F.col("n").cast("double"), row_total.cast("double")), F.lit(0.0)).alias("share"),
    )


def one_vs_rest(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """tp, fp, fn, tn of every class against the rest, per run and split.

    Derived from the (target, pred) count table: each count adds to its
    target's actual total (and true positives when pred = target) and to its
    prediction's predicted total.
    """
    counts = pair_counts(scores)
    zero = F.lit(0).cast("long")
    parts = F.explode(
        F.array(
            F.struct(
                F.col("target").alias("class_id"),
                F.col("n").alias("actual"),
                F.when(F.col("pred") == F.col("target"), F.col("n")).otherwise(zero).alias("tp"),
                zero.alias("predicted"),
            ),
            F.struct(F.col("pred").alias("class_id"), zero.alias("actual"), zero.alias("tp"), F.col("n").alias("predicted")),
        )
    )
    per_class = (
        counts.select(*GROUP, parts.alias("x"))
        .groupBy(*GROUP, F.col("x.class_id").alias("class_id"))
        .agg(F.sum("x.actual").alias("actual"), F.sum("x.tp").alias("tp"), F.sum("x.predicted").alias("predicted"))
    )
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    grid = _class_grid(totals, num_classes, keep=["total"])
    j = grid.join(per_class, [*GROUP, "class_id"], "left").na.fill(0, ["actual", "tp", "predicted"])
    return j.select(
        *GROUP,
        F.col("class_id").cast("int").alias("class_id"),
        F.col("tp").cast("long").alias("tp"),
        (F.col("predicted") - F.col("tp")).cast("long").alias("fp"),
        (F.col("actual") - F.col("tp")).cast("long").alias("fn"),
        (F.col("total") - F.col("actual") - F.col("predicted") + F.col("tp")).cast("long").alias("tn"),
    )


MEASURES = ["accuracy", "sensitivity", "specificity", "precision", "g", "f1", "mcc"]


def class_measures(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Per-class textbook measures from one_vs_rest, plus a macro row (class_id NULL).

    A zero denominator or an undefined input gives NULL; the macro row averages
    the non-NULL class values.
    """
    o = one_vs_rest(scores, num_classes)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    acc = F.try_divide(tp + tn, tp + fp + fn + tn)
    sens = F.try_divide(tp, tp + fn)
    spec = F.try_divide(tn, tn + fp)
    prec = F.try_divide(tp, tp + fp)
    m = o.select(
        *GROUP, "class_id", acc.alias("accuracy"), sens.alias("sensitivity"), spec.alias("specificity"), prec.alias("precision"),
        "tp", "fp", "fn", "tn",
    )
    m = m.withColumn("g", F.sqrt(F.col("sensitivity") * F.col("specificity")))
    m = m.withColumn(
        "f1",
        F.try_divide(2 * F.col("precision") * F.col("sensitivity"), F.col("precision") + F.col("sensitivity")),
    )
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    m = m.withColumn("mcc", F.when(denom > 0, (tp * tn - fp * fn) / denom))
    per_class = m.select(*GROUP, "class_id", *MEASURES)
    macro = per_class.groupBy(*GROUP).agg(*[F.avg(c).alias(c) for c in MEASURES]).select(
        *GROUP, F.lit(None).cast("int").alias("class_id"), *MEASURES
    )
    return per_class.unionByName(macro)


def accuracy_summary(scores: DataFrame) -> DataFrame:
    """Accuracy, subset accuracy, Hamming loss and Hamming accuracy per run and split."""
    s = scored(scores)
    out = s.groupBy(*GROUP).agg(
        F.avg((F.col("pred") == F.col("target")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(
        *GROUP,
        "accuracy",
        F.col("accuracy").alias("subset_accuracy"),
        (F.lit(1.0) - F.col("accuracy")).alias("hamming_loss"),
        (F.lit(1.0) - (F.lit(1.0) - F.col("accuracy"))).alias("hamming_accuracy"),
        "n",
    )


def sample_accuracy(scores: DataFrame) -> DataFrame:
    """Mean set overlap of {target} and {pred}, and the truthy-id rule with 0/0 as NULL."""
    s = scored(scores)
    t_true, p_true = F.col("target") != 0, F.col("pred") != 0
    a = (t_true & p_true).cast("double")
    o = t_true | p_true
    truthy = F.when(o, a)
    set_acc = F.try_divide(
        F.size(F.array_intersect(F.array("target"), F.array("pred"))).cast("double"),
        F.size(F.array_union(F.array("target"), F.array("pred"))).cast("double"),
    )
    return s.groupBy(*GROUP).agg(
        F.avg(set_acc).alias("set_accuracy"),
        F.avg(truthy).alias("truthy_accuracy"),
        F.count_if(~o).alias("truthy_nulls"),
    )


def top_k_accuracy(scores: DataFrame) -> DataFrame:
    """Share of rows whose target ranks first / in the first two by logit (ties favour the target)."""
    s = scores.where(F.col("logits").isNotNull()).withColumn("_rank", Sc.target_rank("logits", "target"))
    return s.groupBy(*GROUP).agg(
        F.avg((F.col("_rank") < 1).cast("double")).alias("top1"),
        F.avg((F.col("_rank") < 2).cast("double")).alias("top2"),
        F.count(F.lit(1)).alias("n"),
    )


def predicted_class_counts(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Times each class is predicted and is the true class, per run and split."""
    o = one_vs_rest(scores, num_classes)
    return o.select(
        *GROUP,
        "class_id",
        (F.col("tp") + F.col("fp")).alias("predicted"),
        (F.col("tp") + F.col("fn")).alias("actual"),
    )


def class_members(scores: DataFrame) -> DataFrame:
    """Sample ids of each true class in ascending order."""
    return scores.groupBy("target").agg(F.sort_array(F.collect_list("sample_id")).alias("sample_ids")).select(
        "target", "sample_ids", F.size("sample_ids").cast("long").alias("n")
    )


def score_range(p: Column, steps_per_octave: int = 16) -> Column:
    """Number of the range that a score from 0 to 1 falls in, ascending and finer towards both ends."""
    low = F.floor(F.log2(p) * steps_per_octave) + steps_per_octave
    high = -F.floor(F.log2(1 - p) * steps_per_octave) - steps_per_octave
    ends = F.when(p <= 0, -(1 << 20)).when(p >= 1, 1 << 20)
    return ends.when(p <= 0.5, low).otherwise(high).cast("int")


def roc_auc(scores: DataFrame, num_classes: int = NUM_CLASSES, steps_per_octave: int = 16) -> DataFrame:
    """One-vs-rest ROC AUC per class from softmax probabilities, and the macro mean.

    AUC is the Mann-Whitney statistic: for each positive, the negatives with a
    lower score plus half those with an equal one, over positives x negatives.
    Scores are first grouped to distinct values per class; the "negatives
    below" running count is then computed in parallel per score bucket plus
    each bucket's offset, so one class never funnels through a single task.
    Buckets are steps of ``log2(p)`` up to one half and of ``-log2(1 - p)``
    above: monotone in the score, and spread at both ends, since softmax scores
    crowd close to 0 and those of a confident model close to 1.
    """
    s = scores.where(F.col("logits").isNotNull()).select(
        *GROUP, "target", F.posexplode(Sc.softmax("logits")).alias("class_id", "p")
    )
    s = s.withColumn("_pos", (F.col("target") == F.col("class_id")).cast("long"))
    by_value = s.groupBy(*GROUP, "class_id", "p").agg(
        F.sum("_pos").alias("pe"), F.sum(1 - F.col("_pos")).alias("ne")
    )
    by_value = by_value.withColumn("_b", score_range(F.col("p"), steps_per_octave))
    keys = [*GROUP, "class_id"]
    per_bucket = by_value.groupBy(*keys, "_b").agg(F.sum("ne").alias("_nb"))
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_b", F.coalesce(F.sum("_nb").over(w_b), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*keys, "_b").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    # There are offsets for every run: merged in the shuffle that the ranks need anyway, they are never broadcast.
    ranked = by_value.join(offsets.hint("merge"), [*keys, "_b"], "inner").withColumn(
        "below", F.col("_off") + F.coalesce(F.sum("ne").over(w_in), F.lit(0))
    )
    per_class = ranked.groupBy(*keys).agg(
        F.sum(F.col("pe") * (F.col("below") + F.col("ne") * 0.5)).alias("_u"),
        F.sum("pe").alias("positives"),
        F.sum("ne").alias("negatives"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives")))
    out = per_class.select(
        *GROUP,
        F.col("class_id").cast("int").alias("class_id"),
        auc.alias("auc"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
    )
    # The macro row carries the mean AUC; positives and negatives are per-class notions.
    macro = out.groupBy(*GROUP).agg(F.avg("auc").alias("auc")).select(
        *GROUP,
        F.lit(None).cast("int").alias("class_id"),
        "auc",
        F.lit(None).cast("long").alias("positives"),
        F.lit(None).cast("long").alias("negatives"),
    )
    return out.unionByName(macro)
