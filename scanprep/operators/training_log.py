"""Training logs: per-epoch loss curves and one summary row per run.

A run that resumed from a checkpoint logs some epochs again; the row with the
latest ``logged_at`` wins. ``max`` over a struct led by ``logged_at`` picks it
deterministically (ties then by loss) and aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_losses(losses: DataFrame) -> DataFrame:
    """One row per (run_id, series, epoch): the latest logged loss and how many rows it had."""
    return losses.groupBy("run_id", "series", "epoch").agg(
        F.max(F.struct("logged_at", "loss")).alias("_l"), F.count(F.lit(1)).alias("logged")
    ).select("run_id", "series", "epoch", F.col("_l.loss").alias("loss"), "logged")


def loss_curves(losses: DataFrame) -> DataFrame:
    """Train and validation loss side by side per (run, epoch); NULL where a series is absent."""
    latest = latest_losses(losses.where(F.col("series").isin("train", "val")))
    return latest.groupBy("run_id", "epoch").agg(
        F.max(F.when(F.col("series") == "train", F.col("loss"))).alias("train_loss"),
        F.max(F.when(F.col("series") == "val", F.col("loss"))).alias("val_loss"),
    )


def model_runs_overview(scores: DataFrame, losses: DataFrame) -> DataFrame:
    """Scored and failed samples, logged and relogged epochs, final losses per run."""
    scored = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("logits").isNull()).alias("failed")
    )
    latest = latest_losses(losses)
    final = latest.groupBy("run_id").agg(
        F.max(F.when(F.col("series") == "train", F.struct("epoch", "loss"))).alias("_t"),
        F.max(F.when(F.col("series") == "val", F.struct("epoch", "loss"))).alias("_v"),
        F.count_if(F.col("logged") > 1).alias("relogged"),
    )
    epochs = losses.groupBy("run_id").agg(F.count_distinct("epoch").alias("epochs"))
    logs = final.join(epochs, "run_id", "inner")
    j = scored.join(logs, "run_id", "full_outer")
    return j.select(
        "run_id",
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("epochs", F.lit(0)).cast("long").alias("epochs"),
        F.coalesce("relogged", F.lit(0)).cast("long").alias("relogged"),
        F.col("_t.loss").alias("final_train_loss"),
        F.col("_v.loss").alias("final_val_loss"),
    )
