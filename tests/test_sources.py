"""File sources and sinks: listings, CSV split tables, text label sheets and image trees round-trip."""

import os

from oracle import rows_of_spark
from pyspark.sql import functions as F

from scanprep.operators import images as I
from scanprep.operators import labels as L
from scanprep.operators import layout as Lo
from scanprep.plans import images
from scanprep.sources import files, tables


def test_listing_of_an_export_folder(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "export")
    manifest = images.run_export(spark, tables.scan_objects(spark, root), tables.image_listing(spark, root), out)
    saved = {r.output_path for r in manifest.where(F.col("status") == "saved").collect()}
    listed = files.list_objects(spark, out, glob="*.jpg").collect()
    assert {r.object_key for r in listed} == saved
    assert all(r.size_bytes > 0 for r in listed)


def test_split_tables_round_trip_through_csv(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    rows = tables.split_rows(spark, root)
    folder = tmp_path / "splits"
    folder.mkdir()
    # One CSV file per split file name, as an earlier split run wrote them.
    for name in [r.split_file for r in rows.select("split_file").distinct().collect()]:
        part = rows.where(F.col("split_file") == name).drop("split_file").toPandas()
        part.to_csv(folder / name, index=False)
    back = files.read_split_tables(spark, str(folder)).drop("split")

    def norm(df):
        # A CSV cell cannot tell NULL from '', so compare with NULL read as ''.
        return rows_of_spark(df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns]))

    assert norm(back.select(*rows.columns)) == norm(rows)


def test_csv_table_sink_and_source(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    work = tables.work_list(spark, root)
    path = str(tmp_path / "work_list")
    files.write_csv_table(work, path)
    assert rows_of_spark(files.read_work_list(spark, path)) == rows_of_spark(work)


def test_label_lines_keep_sheet_order_across_files(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    sheet = tables.label_sheet(spark, root).orderBy("line_no").toPandas()
    folder = tmp_path / "sheet"
    folder.mkdir()
    # Three files of different sizes, so Spark packs them out of name order.
    chunks = [sheet.iloc[:5], sheet.iloc[5:60], sheet.iloc[60:]]
    for i, chunk in enumerate(chunks):
        (folder / f"part-{i}.txt").write_text("".join(line + "\n" for line in chunk["line"]), encoding="utf-8")
    back = files.read_label_lines(spark, str(folder)).orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(len(sheet)))
    assert [r.line for r in back] == list(sheet["line"])
    records = files.read_label_lines(spark, str(folder), header=True)
    assert [r.line_no for r in records.orderBy("line_no").collect()] == list(range(1, len(sheet)))
    parsed = L.parse_label_sheet(files.read_label_lines(spark, str(folder)))
    assert parsed.count() == L.parse_label_sheet(tables.label_sheet(spark, root)).count()


def test_image_tree_from_copied_files(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    export = str(tmp_path / "export")
    images.run_export(spark, tables.scan_objects(spark, root), tables.image_listing(spark, root), export)
    exported = files.list_image_tree(spark, export)
    plan = Lo.organize_plan(tables.split_rows(spark, root), exported)
    tree_root = str(tmp_path / "organised")
    copied = Lo.copy_images(plan, export, tree_root).collect()
    assert copied and all(r.copied_bytes > 0 for r in copied)
    want = {r.target_path for r in plan.where(F.col("status") == "copied").collect()}
    listing = files.list_image_tree(spark, tree_root)
    assert {r.path for r in listing.collect()} == want
    tree = I.read_image_tree(listing).collect()
    assert {r.path for r in tree} == want
    missing = plan.where(F.col("status") == "missing").count()
    assert missing == plan.count() - len(plan.where(F.col("status") == "copied").collect())


def test_tree_images_decode_back_to_the_exported_pixels(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    export = str(tmp_path / "export")
    manifest = images.run_export(spark, tables.scan_objects(spark, root), tables.image_listing(spark, root), export)
    plan = Lo.organize_plan(tables.split_rows(spark, root), files.list_image_tree(spark, export))
    tree_root = str(tmp_path / "organised")
    Lo.copy_images(plan, export, tree_root).collect()
    decoded = files.read_images(spark, tree_root)
    tree = I.read_image_tree(files.list_image_tree(spark, tree_root)).join(decoded, "path")
    saved = {r.filename: bytes(r.image) for r in manifest.where(F.col("status") == "saved").collect()}
    rows = tree.collect()
    assert rows and {r.path for r in rows} == {r.target_path for r in plan.where(F.col("status") == "copied").collect()}
    for r in rows:
        assert bytes(r.image) == saved[r.filename]
        assert len(r.image) == r.pixel_rows * r.pixel_columns * 3
