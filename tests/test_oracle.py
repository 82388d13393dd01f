"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

import os

import pytest

from oracle import diff, duck, rows_of_duck, rows_of_spark
from scanprep.plans import dataset, evaluation, images, reports, streaming

CASES = {
    "catalog_archive": (dataset.catalog_archive, dataset.CATALOG_ARCHIVE_SQL),
    "parse_label_sheet": (dataset.parse_label_sheet, dataset.PARSED_LABELS_SQL),
    "label_sheet_rejects": (dataset.label_sheet_rejects, dataset.LABEL_SHEET_REJECTS_SQL),
    "multi_label_patients": (dataset.multi_label_patients, dataset.MULTI_LABEL_PATIENTS_SQL),
    "distinct_values": (dataset.distinct_values, dataset.DISTINCT_VALUES_SQL),
    "head_rows": (dataset.head_rows, dataset.HEAD_ROWS_SQL),
    "build_labelled_dataset": (dataset.build_labelled_dataset, dataset.LABELLED_FILES_SQL),
    "join_coverage": (dataset.join_coverage, dataset.JOIN_COVERAGE_SQL),
    "label_coverage": (dataset.label_coverage, dataset.LABEL_COVERAGE_SQL),
    "split_label_mismatch": (dataset.split_label_mismatch, dataset.SPLIT_LABEL_MISMATCH_SQL),
    "diagnosis_split_distribution": (dataset.diagnosis_split_distribution, dataset.DIAGNOSIS_SPLIT_DISTRIBUTION_SQL),
    "stratified_split": (dataset.stratified_split, dataset.STRATIFIED_SPLIT_SQL),
    "sample_per_class": (images.sample_per_class, images.SAMPLE_PER_CLASS_SQL),
    "sample_classes": (images.sample_classes, images.SAMPLE_CLASSES_SQL),
    "sample_rows": (images.sample_rows, images.SAMPLE_ROWS_SQL),
    "balanced_resample": (images.balanced_resample, images.BALANCED_RESAMPLE_SQL),
    "assign_batches": (images.assign_batches, images.ASSIGN_BATCHES_SQL),
    "epoch_batches": (images.epoch_batches, images.EPOCH_BATCHES_SQL),
    "attribute_shortcuts": (dataset.attribute_shortcuts, reports.ATTRIBUTE_SHORTCUTS_SQL),
    "suspect_labels": (evaluation.suspect_labels, evaluation.SUSPECT_LABELS_SQL),
    "scan_directory": (reports.scan_directory, reports.SCAN_DIRECTORY_SQL),
    "archive_summary": (reports.archive_summary, reports.ARCHIVE_SUMMARY_SQL),
    "value_counts": (reports.value_counts, reports.VALUE_COUNTS_SQL),
    "row_counts": (reports.row_counts, reports.ROW_COUNTS_SQL),
    "duplicate_filenames": (reports.duplicate_filenames, reports.DUPLICATE_FILENAMES_SQL),
    "bucket_object_counts": (reports.bucket_object_counts, reports.BUCKET_OBJECT_COUNTS_SQL),
    "object_attributes": (reports.object_attributes, reports.OBJECT_ATTRIBUTES_SQL),
    "attribute_lookup": (reports.attribute_lookup, reports.ATTRIBUTE_LOOKUP_SQL),
    "distinct_counts": (reports.distinct_counts, reports.DISTINCT_COUNTS_SQL),
    "validate_inputs": (reports.validate_inputs, reports.VALIDATE_INPUTS_SQL),
    "resolve_work_list": (reports.resolve_work_list, reports.RESOLVE_WORK_LIST_SQL),
    "allow_list": (reports.allow_list, reports.ALLOW_LIST_SQL),
    "pending_exports": (reports.pending_exports, reports.PENDING_EXPORTS_SQL),
    "group_sizes": (reports.group_sizes, reports.GROUP_SIZES_SQL),
    "export_tally": (reports.export_tally, reports.EXPORT_TALLY_SQL),
    "manifest_upsert": (reports.manifest_upsert, reports.MANIFEST_UPSERT_SQL),
    "manifest_merge": (reports.manifest_merge, reports.MANIFEST_MERGE_SQL),
    "output_reconcile": (reports.output_reconcile, reports.OUTPUT_RECONCILE_SQL),
    "read_splits": (reports.read_splits, reports.READ_SPLITS_SQL),
    "split_balance_report": (reports.split_balance_report, reports.SPLIT_BALANCE_REPORT_SQL),
    "stacked_share": (reports.stacked_share, reports.STACKED_SHARE_SQL),
    "class_counts_wide": (reports.class_counts_wide, reports.CLASS_COUNTS_WIDE_SQL),
    "class_index": (reports.class_index, reports.CLASS_INDEX_SQL),
    "duplicate_file_rows": (reports.duplicate_file_rows, reports.DUPLICATE_FILE_ROWS_SQL),
    "patient_split_leakage": (reports.patient_split_leakage, reports.PATIENT_SPLIT_LEAKAGE_SQL),
    "loss_curves": (reports.loss_curves, reports.LOSS_CURVES_SQL),
    "model_runs_overview": (reports.model_runs_overview, reports.MODEL_RUNS_OVERVIEW_SQL),
    "predict_class": (evaluation.predict_class, evaluation.PREDICT_CLASS_SQL),
    "one_hot": (evaluation.one_hot, evaluation.ONE_HOT_SQL),
    "cross_entropy": (evaluation.cross_entropy, evaluation.CROSS_ENTROPY_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "one_vs_rest": (evaluation.one_vs_rest, evaluation.ONE_VS_REST_SQL),
    "predicted_class_counts": (evaluation.predicted_class_counts, evaluation.PREDICTED_CLASS_COUNTS_SQL),
    "class_measures": (evaluation.class_measures, evaluation.CLASS_MEASURES_SQL),
    "accuracy_summary": (evaluation.accuracy_summary, evaluation.ACCURACY_SUMMARY_SQL),
    "sample_accuracy": (evaluation.sample_accuracy, evaluation.SAMPLE_ACCURACY_SQL),
    "top_k_accuracy": (evaluation.top_k_accuracy, evaluation.TOP_K_ACCURACY_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "leakage_effect": (evaluation.leakage_effect, evaluation.LEAKAGE_EFFECT_SQL),
    "any_diagnosis_accuracy": (evaluation.any_diagnosis_accuracy, evaluation.ANY_DIAGNOSIS_ACCURACY_SQL),
    "patient_predictions": (evaluation.patient_predictions, evaluation.PATIENT_PREDICTIONS_SQL),
    "class_members": (evaluation.class_members, evaluation.CLASS_MEMBERS_SQL),
    "probe_pixels": (images.probe_pixels, images.PROBE_PIXELS_SQL),
    "volume_candidates": (images.volume_candidates, images.VOLUME_CANDIDATES_SQL),
    "export_status_counts": (images.export_status_counts, images.EXPORT_STATUS_COUNTS_SQL),
    "organize_images": (images.organize_images, images.ORGANIZE_IMAGES_SQL),
    "split_image_coverage": (images.split_image_coverage, images.SPLIT_IMAGE_COVERAGE_SQL),
    "read_image_tree": (images.read_image_tree, images.READ_IMAGE_TREE_SQL),
    "class_range": (images.class_range, images.CLASS_RANGE_SQL),
    "class_id_drift": (images.class_id_drift, images.CLASS_ID_DRIFT_SQL),
    "streaming_catalog": (streaming.streaming_catalog, dataset.CATALOG_ARCHIVE_SQL),
    "streaming_labelled_files": (streaming.streaming_labelled_files, dataset.LABELLED_FILES_SQL),
    "streaming_modality_counts": (streaming.streaming_modality_counts, streaming.STREAMING_MODALITY_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert got == want, diff(got, want)
