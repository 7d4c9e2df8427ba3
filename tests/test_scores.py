"""Score evaluation jobs against reference SQL, plus hand-worked cases and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimwise.operators import evaluation as ev
from claimwise.operators.ordering import exact_quantile, ordered_running_totals
from claimwise.plans import scores
from claimwise.plans import scores_sql as q

from support import assert_matches_sql

CASES = [
    (scores.score_confusion_matrix, q.SCORE_CONFUSION_MATRIX_SQL),
    (scores.score_classification_metrics, q.SCORE_CLASSIFICATION_METRICS_SQL),
    (scores.f2_threshold_sweep, q.F2_THRESHOLD_SWEEP_SQL),
    (scores.best_f2_threshold, q.BEST_F2_THRESHOLD_SQL),
    (scores.best_f1_threshold, q.BEST_F1_THRESHOLD_SQL),
    (scores.score_roc_auc, q.SCORE_ROC_AUC_SQL),
    (scores.score_roc_curve, q.SCORE_ROC_CURVE_SQL),
    (scores.roc_curve_area, q.ROC_CURVE_AREA_SQL),
    (scores.score_pr_curve, q.SCORE_PR_CURVE_SQL),
    (scores.score_average_precision, q.SCORE_AVERAGE_PRECISION_SQL),
    (scores.recall_priority_threshold, q.RECALL_PRIORITY_THRESHOLD_SQL),
    (scores.score_ensemble, q.SCORE_ENSEMBLE_SQL),
    (scores.contamination_flags, q.CONTAMINATION_FLAGS_SQL),
    (scores.model_comparison, q.MODEL_COMPARISON_SQL),
    (scores.provider_model_report, q.PROVIDER_MODEL_REPORT_SQL),
    (scores.score_validation, q.SCORE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _frame(spark, labels, values, model="m"):
    return spark.createDataFrame([(model, int(y), float(s)) for y, s in zip(labels, values)],
                                 "model string, label int, score double")


def test_hand_worked_ranking_case(spark):
    df = _frame(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert ev.roc_auc(df, ["model"]).first().auc == pytest.approx(0.75)
    assert ev.average_precision(df, ["model"]).first().average_precision == pytest.approx(5 / 6)
    best = ev.best_threshold(ev.threshold_sweep(df, ["model"]), ["model"], "f2").first()
    assert best.threshold_index == 3
    assert best.f2 == pytest.approx(10 / 11)


def test_all_ties_give_half(spark):
    df = _frame(spark, [0, 1, 0, 1], [0.3] * 4)
    assert ev.roc_auc(df, ["model"]).first().auc == pytest.approx(0.5)


def test_auc_null_with_one_class(spark):
    df = _frame(spark, [1, 1], [0.3, 0.4])
    assert ev.roc_auc(df, ["model"]).first().auc is None


def test_golden_confusion_metrics(spark):
    # Confusion matrices with published metric values, recomputed from counts.
    rows = [(911, 70, 15, 86, 0.9214, 0.8515, 0.5513, 0.6693, 0.7679),
            (2897, 2, 185, 0, 0.9394, 0.0, 0.0, 0.0, 0.0),
            (1798, 1101, 10, 175, 0.6398, 0.9459, 0.1371, 0.2396, 0.4340)]
    df = spark.createDataFrame([r[:4] for r in rows], "tn long, fp long, fn long, tp long")
    got = df.select(*ev.metrics_from_counts()).collect()
    for r, g in zip(rows, got):
        for want, have in zip(r[4:], g):
            assert round(have, 4) == pytest.approx(want, abs=1e-4)


def test_running_totals_cross_slices(spark):
    # Many distinct keys over many slices: ranks, cumulative sums and next values
    # must match a plain Python computation.
    import random
    rnd = random.Random(7)
    data = [("a" if i % 3 else "b", float(i), rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(data, "g string, k double, v int")
    out = ordered_running_totals(df, ["g"], "k", ["v"], descending=True, num_slices=13)
    got = {(r.g, r.k): r for r in out.collect()}
    for g in ("a", "b"):
        rows = sorted([d for d in data if d[0] == g], key=lambda d: -d[1])
        cum = 0
        for i, (gg, k, v) in enumerate(rows):
            cum += v
            r = got[(g, k)]
            assert r.rank == i + 1 and r.cum_v == cum
            assert r.total_v == sum(d[2] for d in rows)
            assert r.next_v == (rows[i + 1][2] if i + 1 < len(rows) else None)


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([("m", float(x)) for x in [1, 2, 3, 4]], "model string, v double")
    got = exact_quantile(df, ["model"], "v", 0.5, num_slices=3).first().quantile
    assert got == pytest.approx(2.5)
    got = exact_quantile(df, ["model"], "v", 0.94, num_slices=3).first().quantile
    assert got == pytest.approx(1 + 0.94 * 3)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r.model: r.auc for r in scores.score_roc_auc(spark, sf001).collect()}
    binned = {r.model: r.auc for r in scores.score_roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for m in exact:
        assert abs(exact[m] - binned[m]) <= 0.005


def test_quantiles_within_rank_tolerance(spark, sf001):
    from pyspark.sql import Window
    got = scores.score_quantiles_approx(spark, sf001).collect()
    vals = {}
    for r in spark.read.parquet(f"{sf001}/vehicle_scores.parquet").filter(
            F.col("score").isNotNull()).collect():
        vals.setdefault(r.model, []).append(r.score)
    for r in got:
        xs = sorted(vals[r.model])
        n = len(xs)
        lo = sum(1 for x in xs if x < r.value)
        hi = sum(1 for x in xs if x <= r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
