"""A patient owning a third of the archive: exact results, and the hot key is spread over tasks."""

from contextlib import contextmanager

from scanprep.functions.patients import OPT_VOLUME_SOP_CLASS
from scanprep.operators import dataset


@contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_archive(spark, n=6000):
    # Made-up archive: patient HOT owns a third of the objects, the rest are spread.
    rows = []
    for i in range(n):
        patient = "HOT" if i % 3 == 0 else f"P{i % 400}"
        rows.append((f"dev/{i % 7}/obj{i}.dcm", f"{patient}^D1", "OPT", OPT_VOLUME_SOP_CLASS, "L"))
    objects = spark.createDataFrame(
        rows, "object_key string, patient_name string, modality string, sop_class_uid string, laterality string"
    )
    labels = spark.createDataFrame(
        [(1, "HOT", "A", "s"), (2, "HOT", "B", "s")] + [(10 + p, f"P{p}", f"L{p % 5}", "s") for p in range(400)],
        "label_ord long, studyid string, label string, subdiscipline string",
    )
    return objects, labels


def expected(i):
    return ("HOT", "A") if i % 3 == 0 else (f"P{i % 400}", f"L{(i % 400) % 5}")


def test_hot_patient_is_salted_and_results_are_exact(spark):
    from pyspark.sql import functions as F

    from scanprep.operators.joins import skew_safe_join

    objects, labels = skewed_archive(spark)
    forced = {"max_broadcast_rows": 0, "hot_rows": 500, "salts": 16}
    no_broadcast = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with conf(spark, **no_broadcast):
        rows = dataset.build_labelled_dataset(objects, labels, join_options=forced).collect()
        files = dataset.volume_files(objects)
        first = dataset.earliest_label(labels).withColumnRenamed("studyid", "patient_id")
        pairs = skew_safe_join(files, first, ["patient_id"], "inner", salt_cols=["object_key"], **forced)
        per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        plain = files.join(first, ["patient_id"], "inner")
        plain_tasks = [r["count"] for r in plain.groupBy(F.spark_partition_id()).count().collect()]
    got = {r.filename: (r.studyid, r.label) for r in rows}
    assert got == {f"obj{i}.dcm": expected(i) for i in range(6000)}
    # The plain join puts the hot third in one task; salting spreads it.
    assert max(plain_tasks) >= 2000
    assert max(per_task) < 800 and sum(per_task) == 6000


def test_small_label_side_is_broadcast(spark):
    objects, labels = skewed_archive(spark)
    out = dataset.build_labelled_dataset(objects, labels)
    rows = out.collect()
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
    assert {r.filename: (r.studyid, r.label) for r in rows} == {f"obj{i}.dcm": expected(i) for i in range(6000)}
