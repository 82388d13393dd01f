"""Column functions and small operators on hand-built rows, odd cases included."""

import pytest

from scanprep.functions import labels as FL
from scanprep.functions import paths as FP
from scanprep.functions import patients as FPat
from scanprep.functions import scores as FS
from scanprep.operators import balance, catalog, dataset, labels, metrics, training_log


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_is_dicom_case(spark):
    df = one_col(spark, ["a.dcm", "B.DCM", "n.txt", "x.dcm.bak"])
    got = [r[0] for r in df.where(FP.is_dicom("v")).collect()]
    assert sorted(got) == ["B.DCM", "a.dcm"]
    got = [r[0] for r in df.where(FP.is_dicom("v", case_sensitive=True)).collect()]
    assert got == ["a.dcm"]


def test_patient_parts(spark):
    df = one_col(spark, ["P1^D2", "P1", "P1^D2^x", "", None])
    rows = df.select(FPat.patient_id("v"), FPat.doctor_id("v")).collect()
    assert [tuple(r) for r in rows] == [("P1", "D2"), ("P1", ""), ("P1", "D2"), ("", ""), (None, None)]


def test_record_name_keeps_dash(spark):
    df = spark.createDataFrame([("P1", "L"), ("P1", None), (None, "R")], "p string, l string")
    assert [r[0] for r in df.select(FPat.record_name("p", "l")).collect()] == ["P1-L", "P1-", None]


def test_eye_side(spark):
    df = one_col(spark, ["L", "R", "RL", "B", "", None])
    assert [r[0] for r in df.select(FPat.eye_side("v")).collect()] == ["Left", "Right", "Left", None, None, None]


def test_image_name_and_escape(spark):
    df = spark.createDataFrame([("dir/a.dcm", "a/b%c"), ("b.dcm", ".hidden, x")], "f string, l string")
    rows = df.select(FP.image_name("f"), FP.escape_label("l")).collect()
    assert rows[0][0] == "a.dcm_middle_slice_rgb.jpg"
    assert rows[0][1] == "a%2Fb%25c"
    assert rows[1][1] == "%2Ehidden, x"


def test_route_is_exact(spark):
    df = spark.createDataFrame(
        [("OP", None), ("OPT", FPat.OPT_VOLUME_SOP_CLASS), ("OPT", None), ("opt", FPat.OPT_VOLUME_SOP_CLASS), (None, None)],
        "m string, s string",
    )
    assert [r[0] for r in df.select(FPat.route("m", "s")).collect()] == ["op", "opt_volume", "opt_other", None, None]


SHEET = [
    # Made-up sheet lines for the test: ids, dates and terms are invented.
    (1, "0,P1,x,3 |Joint condition, mild (disorder)|,A"),
    (2, "0,P1,x,2 |Healthy control (finding)|,A"),
    (3, "0,P1,x,no coded term,A"),
    (4, "0,P2"),
    (5, ""),
    (6, '0,P3,x,"7 |  Quoted term (disorder) |",B '),
    (7, "0, P4,x,8 |Two|groups|,C"),
    (8, "0,P5,x,9 |No closing bar (disorder),D"),
]


def test_parse_label_sheet(spark):
    sheet = spark.createDataFrame(SHEET, "line_no long, line string")
    got = {r.label_ord: (r.studyid, r.label, r.subdiscipline) for r in labels.parse_label_sheet(sheet).collect()}
    assert got == {
        1: ("P1", "Joint condition, mild", "A"),
        2: ("P1", "Healthy control (finding)", "A"),
        6: ("P3", "Quoted term", "B "),
        7: (" P4", "Two", "C"),
        8: ("P5", "No closing bar", "D"),
    }
    rejects = {r.line_no: r.reason for r in labels.label_sheet_rejects(sheet).collect()}
    assert rejects == {3: "no_coded_term", 4: "too_few_fields", 5: "too_few_fields"}


def test_strip_handles_tabs_and_unicode_blanks(spark):
    df = one_col(spark, ["\t a  ", "　b ", "c"])
    assert [r[0] for r in df.select(FL.strip("v")).collect()] == ["a", "b", "c"]


def test_first_label_wins_per_file(spark):
    # A patient with labels A then B and two files gives two rows, both A.
    objects = spark.createDataFrame(
        [
            ("x/f1.dcm", "P1^D", "OPT", FPat.OPT_VOLUME_SOP_CLASS, "L"),
            ("y/f2.dcm", "P1^D", "OPT", FPat.OPT_VOLUME_SOP_CLASS, "R"),
            ("z/f3.dcm", None, "OPT", FPat.OPT_VOLUME_SOP_CLASS, "R"),
        ],
        "object_key string, patient_name string, modality string, sop_class_uid string, laterality string",
    )
    labs = spark.createDataFrame(
        [(10, "P1", "A", "s"), (20, "P1", "B", "s"), (5, None, "N", "s")],
        "label_ord long, studyid string, label string, subdiscipline string",
    )
    rows = sorted(dataset.build_labelled_dataset(objects, labs).collect())
    assert [(r.filename, r.label, r.label_ord) for r in rows] == [("f1.dcm", "A", 10), ("f2.dcm", "A", 10)]


def test_repeated_file_name_takes_smallest_key(spark):
    objects = spark.createDataFrame(
        [("b/f.dcm", "P1", "OPT", FPat.OPT_VOLUME_SOP_CLASS, "L"), ("a/f.dcm", "P1", "OPT", FPat.OPT_VOLUME_SOP_CLASS, "R")],
        "object_key string, patient_name string, modality string, sop_class_uid string, laterality string",
    )
    labs = spark.createDataFrame([(1, "P1", "A", "s")], "label_ord long, studyid string, label string, subdiscipline string")
    rows = dataset.build_labelled_dataset(objects, labs).collect()
    assert [(r.filename, r.object_key) for r in rows] == [("f.dcm", "a/f.dcm")]


def test_value_counts_ranks_without_gaps(spark):
    objects = spark.createDataFrame(
        [(f"k{i}.dcm", lat) for i, lat in enumerate(["L", "L", "R", "R", None, "", "B"])],
        "object_key string, laterality string",
    )
    rows = catalog.value_counts(objects).orderBy("rank").collect()
    assert [(r.value, r.n, r.rank) for r in rows] == [("L", 2, 1), ("R", 2, 2), ("", 1, 3), ("B", 1, 4), ("Unknown", 1, 5)]


def test_caption_carries_true_count(spark):
    # A class with 29 of 100 rows shows '29 (29.0%)'.
    rows = [("s", "A" if i < 29 else "B", "f%d" % i, "train.csv") for i in range(100)]
    split_rows = spark.createDataFrame(
        [(r[0], r[1], None, r[2], None, None, None, r[3]) for r in rows],
        "studyid string, disease_en string, subdiscipline string, filename string, sop_class_uid string, "
        "modality string, laterality string, split_file string",
    )
    aliases = spark.createDataFrame([("A", "a", 0)], "label string, short_label string, class_id int")
    rep = {r.label: r for r in balance.split_balance_report(split_rows, aliases).collect()}
    assert rep["A"].caption == "29 (29.0%)"
    assert rep["A"].short_label == "a" and rep["B"].short_label == "B"
    assert rep["B"].train_rank == 1 and rep["A"].train_rank == 2


def test_balance_report_without_train_split_has_no_rank(spark):
    split_rows = spark.createDataFrame(
        [("s", "A", None, "f1", None, None, None, "val.csv"), ("s", "B", None, "f2", None, None, None, "test.csv")],
        "studyid string, disease_en string, subdiscipline string, filename string, sop_class_uid string, "
        "modality string, laterality string, split_file string",
    )
    aliases = spark.createDataFrame([], "label string, short_label string, class_id int")
    rep = balance.split_balance_report(split_rows, aliases).collect()
    assert len(rep) == 4 and all(r.train_rank is None for r in rep)
    assert sorted((r.split, r.label, r.n) for r in rep) == [("test", "A", 0), ("test", "B", 1), ("val", "A", 1), ("val", "B", 0)]


def test_argmax_ties_go_low_and_softmax_sums_to_one(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), (None,)], "logits array<float>")
    rows = df.select(FS.argmax("logits"), FS.softmax("logits")).collect()
    assert rows[0][0] == 1 and abs(sum(rows[0][1]) - 1) < 1e-12
    assert rows[1][0] is None and rows[1][1] is None


SCORES = "sample_id long, run_id long, split string, filename string, target int, logits array<float>"


def _scores(spark, rows):
    return spark.createDataFrame(rows, SCORES)


def test_confusion_row_of_absent_class_is_zero(spark):
    s = _scores(spark, [(1, 1, "val", "f", 0, [2.0, 1.0, 0.0]), (2, 1, "val", "g", 1, [2.0, 1.0, 0.0])])
    cm = metrics.confusion_matrix(s, num_classes=3).collect()
    assert len(cm) == 9 and sum(r.n for r in cm) == 2
    assert all(r.n == 0 and r.share == 0.0 for r in cm if r.target == 2)
    assert [r.share for r in cm if r.target == 0 and r.pred == 0] == [1.0]


def test_sample_accuracy_modes(spark):
    # (target, pred) = (0,0), (1,2), (0,1): truthy gives NULL, 1, 0; sets give 1, 0, 0.
    s = _scores(
        spark,
        [
            (1, 1, "val", "a", 0, [5.0, 0.0, 0.0]),
            (2, 1, "val", "b", 1, [0.0, 0.0, 5.0]),
            (3, 1, "val", "c", 0, [0.0, 5.0, 0.0]),
        ],
    )
    r = metrics.sample_accuracy(s).collect()[0]
    assert r.set_accuracy == pytest.approx(1 / 3)
    assert r.truthy_accuracy == pytest.approx(0.5)
    assert r.truthy_nulls == 1


def test_top_k_counts_ties_for_the_target(spark):
    s = _scores(spark, [(1, 1, "t", "a", 1, [3.0, 3.0, 0.0]), (2, 1, "t", "b", 2, [3.0, 2.0, 1.0])])
    r = metrics.top_k_accuracy(s).collect()[0]
    assert (r.top1, r.top2, r.n) == (0.5, 0.5, 2)


def test_roc_auc_half_for_ties(spark):
    # Equal scores everywhere: every class has AUC 0.5 when it has both kinds of row.
    s = _scores(spark, [(i, 1, "t", "f", i % 2, [0.0, 0.0]) for i in range(6)])
    rows = {r.class_id: r for r in metrics.roc_auc(s, num_classes=2).collect()}
    assert rows[0].auc == 0.5 and rows[1].auc == 0.5 and rows[None].auc == 0.5
    assert rows[0].positives == 3 and rows[0].negatives == 3


def test_roc_auc_broadcasts_nothing(spark):
    # Made-up scores of many runs; what is joined to them grows with the runs.
    s = _scores(spark, [(10 * r + i, r, "t", "f", i % 2, [i / 7, 0.5]) for r in range(40) for i in range(10)])
    found = metrics.roc_auc(s, num_classes=2)
    assert len(found.collect()) == 40 * 3
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_score_ranges_ascend_and_spread_confident_scores(spark):
    from pyspark.sql import functions as F

    # Made-up scores of a confident model: most are within a thousandth of 0 or 1.
    near = [10 ** (-3 - i / 100) for i in range(900)]
    scores = sorted([0.0, 0.25, 0.5, 0.500001, 0.75, 1.0, *near, *(1 - p for p in near)])
    found = spark.createDataFrame([(p,) for p in scores], "p double").select("p", metrics.score_range(F.col("p")).alias("b"))
    ranges = [r.b for r in sorted(found.collect())]
    assert ranges == sorted(ranges)
    assert max(ranges.count(b) for b in set(ranges)) < 10


def test_class_measures_null_on_zero_denominator(spark):
    s = _scores(spark, [(1, 1, "t", "a", 0, [1.0, 0.0, 0.0])])
    rows = {r.class_id: r for r in metrics.class_measures(s, num_classes=3).collect()}
    assert rows[1].precision is None and rows[1].sensitivity is None and rows[1].mcc is None
    assert rows[0].accuracy == 1.0 and rows[None].accuracy == 1.0


def test_loss_curves_resolve_relogged_epochs(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Train and validation losses from a made-up run; epoch 1 of 'train' is logged twice.
    losses = spark.createDataFrame(
        [
            (1, "train", 0, 0.9, t),
            (1, "val", 0, 1.0, t),
            (1, "train", 1, 0.8, t),
            (1, "train", 1, 0.7, t + dt.timedelta(hours=1)),
            (1, "val", 1, float("nan"), t),
            (1, "other", 2, 0.1, t),
        ],
        "run_id long, series string, epoch int, loss double, logged_at timestamp",
    )
    rows = {r.epoch: r for r in training_log.loss_curves(losses).collect()}
    assert set(rows) == {0, 1}
    assert rows[1].train_loss == 0.7
    assert rows[1].val_loss != rows[1].val_loss  # NaN kept


def test_one_hot_out_of_range_and_decode(spark):
    s = _scores(spark, [(1, 1, "t", "a", 5, [0.0, 1.0]), (2, 1, "t", "b", 0, None)])
    rows = {r.sample_id: r for r in metrics.one_hot(s, num_classes=3).collect()}
    assert rows[1].target_one_hot == [0, 0, 0] and rows[1].target_decoded is None
    assert rows[1].pred_one_hot == [0, 1, 0]
    assert rows[2].target_one_hot == [1, 0, 0] and rows[2].pred_one_hot is None and rows[2].target_decoded == 0


def test_loss_history_example_gives_ten_rows(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    train = [0.9, 0.8, 0.7, 0.6, 0.5]
    val = [1.0, 0.9, 0.85, 0.8, 0.75]
    rows = [(1, "train", e, v, t) for e, v in enumerate(train)] + [(1, "val", e, v, t) for e, v in enumerate(val)]
    losses = spark.createDataFrame(rows, "run_id long, series string, epoch int, loss double, logged_at timestamp")
    curves = training_log.loss_curves(losses).orderBy("epoch").collect()
    assert [(r.train_loss, r.val_loss) for r in curves] == list(zip(train, val))


def test_deep_head_window_matches_the_top_k_path(spark):
    # Made-up sheet with uneven gaps in line numbers.
    lines = [(i * 7 + (i % 5) * 3, f"line {i}") for i in range(3000)]
    sheet = spark.createDataFrame(lines, "line_no long, line string")
    for k, n in [(0, 5), (1234, 50), (2990, 20), (5000, 3)]:
        deep = labels.head_rows(sheet, k, n, top_k_limit=0, buckets=64).orderBy("pos").collect()
        top = labels.head_rows(sheet, k, n).orderBy("pos").collect()
        assert [tuple(r) for r in deep] == [tuple(r) for r in top]
        assert [r.pos for r in deep] == list(range(k, min(k + n, 3000)))
