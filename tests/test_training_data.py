"""Splits, folds, weights and standardization: exact sizes and their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimwise.operators import splits
from claimwise.plans import training_data as td


def _sizes(df, label, col):
    return {(r[0], r[1]): r[2] for r in df.groupBy(col, label).count().collect()}


@pytest.mark.parametrize("job,label", [(td.provider_train_val_test_split, "PotentialFraud"),
                                       (td.vehicle_train_val_test_split, "FraudFound_P")])
def test_split_sizes_exact(spark, sf001, job, label):
    out = job(spark, sf001).cache()
    n = out.count()
    sizes = _sizes(out, label, "split")
    n_test = sum(v for (s, _), v in sizes.items() if s == "test")
    n_val = sum(v for (s, _), v in sizes.items() if s == "validation")
    assert n_test == math.ceil(0.2 * n)
    assert n_val == math.ceil(0.1 * (n - n_test))
    counts = {r[0]: r[1] for r in out.groupBy(label).count().collect()}
    want = splits.largest_remainder(n_test, counts)
    for c in counts:
        assert sizes.get(("test", c), 0) == want[c]
    assert out.select(out.columns[0]).distinct().count() == n


def test_split_independent_of_partitioning(spark, sf001):
    a = td.vehicle_train_val_test_split(spark, sf001)
    b = splits.train_val_test_split(
        td._vehicle_rows(spark, sf001).repartition(17).orderBy(F.rand(3)),
        "PolicyNumber", "FraudFound_P", 0.2, 0.1, 42)
    diff = a.join(b, "PolicyNumber").filter(a.split != b.split).count()
    assert diff == 0
    c = splits.train_val_test_split(td._vehicle_rows(spark, sf001), "PolicyNumber",
                                    "FraudFound_P", 0.2, 0.1, 7)
    assert a.join(c, "PolicyNumber").filter(a.split != c.split).count() > 0


def test_holdout_exact(spark, sf001):
    out = td.provider_holdout_split(spark, sf001)
    n = out.count()
    assert out.filter("split = 'test'").count() == math.ceil(0.2 * n)
    assert out.filter("split = 'train'").count() == n - math.ceil(0.2 * n)


@pytest.mark.parametrize("job,label", [(td.provider_stratified_folds, "PotentialFraud"),
                                       (td.vehicle_stratified_folds, "FraudFound_P")])
def test_folds_balanced(spark, sf001, job, label):
    out = job(spark, sf001)
    sizes = _sizes(out, label, "fold")
    for c in {k[1] for k in sizes}:
        per = [sizes.get((f, c), 0) for f in range(5)]
        assert max(per) - min(per) <= 1


def test_largest_remainder():
    assert splits.largest_remainder(1082, {0: 4904, 1: 506}) == {0: 981, 1: 101}
    assert sum(splits.largest_remainder(7, {0: 3, 1: 3, 2: 3}).values()) == 7


@pytest.mark.parametrize("job,label", [(td.provider_class_weights, "PotentialFraud"),
                                       (td.vehicle_class_weights, "FraudFound_P")])
def test_class_weights(spark, sf001, job, label):
    rows = {r.label: r for r in job(spark, sf001).collect()}
    n = sum(r.rows for r in rows.values())
    assert rows[1].weight_ratio == pytest.approx(rows[0].rows / rows[1].rows)
    assert rows[0].weight_ratio == 1.0
    assert sum(r.weight_balanced * r.rows for r in rows.values()) == pytest.approx(n)


def test_standardize_laws(spark, sf001):
    out = td.provider_feature_standardize(spark, sf001)
    cols = [c for c in out.columns if c not in ("Provider", "PotentialFraud")]
    stats = out.agg(*[x for c in cols for x in (F.avg(c).alias(f"m{c}"),
                                                 F.stddev_pop(c).alias(f"s{c}"))]).first()
    for c in cols:
        assert abs(stats[f"m{c}"]) < 1e-9
        assert stats[f"s{c}"] == pytest.approx(1.0) or stats[f"s{c}"] == pytest.approx(0.0)


def test_feature_matrix(spark, sf001):
    out = td.provider_feature_matrix(spark, sf001)
    row = out.first()
    assert len(row.features) == 40
    assert out.count() == td.provider_train_val_test_split(spark, sf001).count()
