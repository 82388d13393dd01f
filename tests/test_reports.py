"""Reports without an exact statement: estimates checked against exact answers."""

import os

import pytest

from oracle import duck
from scanprep.plans import reports


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_patients_within_tolerance(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = dict(
        duck(root)
        .execute(
            """
            SELECT coalesce(modality, 'Unknown'), count(DISTINCT split_part(patient_name, '^', 1)) FROM scan_objects
            WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm' GROUP BY 1
            UNION ALL
            SELECT 'ALL', count(DISTINCT split_part(patient_name, '^', 1)) FROM scan_objects
            WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm'
            """
        )
        .fetchall()
    )
    files = dict(
        duck(root)
        .execute(
            """
            SELECT coalesce(modality, 'Unknown'), count(*) FROM scan_objects
            WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm' GROUP BY 1
            UNION ALL SELECT 'ALL', count(*) FROM scan_objects WHERE lower(regexp_extract(object_key, '[^/]*$')) LIKE '%.dcm'
            """
        )
        .fetchall()
    )
    rows = reports.approx_distinct_patients(spark, root).collect()
    assert {r.modality for r in rows} == set(exact)
    for r in rows:
        want = exact[r.modality]
        assert r.files == files[r.modality]
        if want < 40:
            assert abs(r.patients - want) <= 2
        else:
            assert abs(r.patients - want) <= 0.05 * want


def test_manifest_merged_in_batches_equals_one_consolidation(spark, data_dir, tmp_path):
    from oracle import rows_of_spark
    from pyspark.sql import functions as F

    from scanprep.operators import manifest as M
    from scanprep.operators import upsert as U
    from scanprep.sources import tables

    raw = tables.export_manifest(spark, os.path.join(data_dir, "odd"))
    table = str(tmp_path / "table")
    first = F.pmod(F.xxhash64("written_at", "manifest_file"), F.lit(3)) == 0
    for part in (raw.where(first), raw.where(~first)):
        U.upsert(spark, table, M.consolidate_manifest(part), "filename", M.reduce_manifest, buckets=4)
    merged = U.read_table(spark, table).drop("_order")
    assert rows_of_spark(merged.select(*M.manifest_upsert(raw).columns)) == rows_of_spark(M.manifest_upsert(raw))
