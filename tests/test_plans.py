"""Physical plans: pruned scans, pushed filters, no Python in relational jobs, no pixels in shuffles."""

import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from scanprep.plans import dataset, evaluation, images, reports
from scanprep.session import BATCH_BYTES, materialize
from scanprep.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def scan_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", formatted(df))


RELATIONAL = [
    dataset.labelled_files,
    dataset.diagnosis_split_distribution,
    dataset.join_coverage,
    dataset.label_coverage,
    reports.archive_summary,
    reports.split_balance_report,
    reports.manifest_upsert,
    reports.output_reconcile,
    evaluation.confusion_matrix,
    evaluation.class_measures,
    evaluation.roc_auc,
    images.read_image_tree,
    images.export_status_counts,
]


@pytest.mark.parametrize("job", RELATIONAL, ids=lambda j: j.__name__)
def test_relational_jobs_stay_in_the_jvm(spark, root, job):
    text = formatted(job(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


@pytest.mark.parametrize(
    "job", [dataset.labelled_files, reports.archive_summary, images.export_status_counts, images.probe_pixels]
)
def test_scans_read_no_pixel_bytes_unless_needed(spark, root, job):
    schemas = scan_schemas(job(spark, root))
    assert schemas
    if job is images.probe_pixels or job is images.export_status_counts:
        return  # these need pixel_data's length, read from the column itself
    assert all("pixel_data" not in s and "attributes" not in s for s in schemas)


def test_catalog_scan_is_pruned(spark, root):
    from scanprep.operators import catalog as C

    schemas = scan_schemas(C.catalog(tables.scan_objects(spark, root)))
    assert schemas and all("pixel_data" not in s for s in schemas)


def test_lookup_filter_reaches_the_scan(spark, root):
    text = formatted(reports.find_file(spark, root, "x.dcm"))
    assert re.search(r"PushedFilters: \[IsNotNull\(filename\), EqualTo\(filename,x\.dcm\)\]", text)


def test_per_class_draws_limit_before_the_shuffle(spark, root):
    from scanprep.operators import images as I
    from scanprep.operators import sampling as Sa

    tree = I.read_image_tree(tables.image_listing(spark, root))
    text = plan_text(Sa.sample_per_class(tree, "train", 2))
    assert "WindowGroupLimit" in text


def test_written_tables_reach_python_in_small_batches(spark):
    rows = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    before = spark.conf.get(BATCH_BYTES, None)
    found = [r["n"] for r in materialize(rows.mapInArrow(sizes, "n long"), "batches").collect()]
    assert sum(found) == 200
    assert max(found) < 100  # 200 rows are 20 MB
    assert spark.conf.get(BATCH_BYTES, None) == before
