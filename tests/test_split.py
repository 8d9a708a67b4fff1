"""The fingerprint split against a scalar implementation, and its laws."""

import random
import string

import pandas as pd
import pytest
from ebbflow.operators import training
from ebbflow.plans import inputs


@pytest.fixture(params=["sf0.01", "odd"])
def store(request, spark, data_root):
    return inputs.feature_store(spark, f"{data_root}/{request.param}")


def test_split_does_not_depend_on_partitioning(store):
    a = sorted(training.split_assignment(store).collect())
    b = sorted(training.split_assignment(store.repartition(13)).collect())
    assert a == b


def test_training_matrix_class_weights_and_levels(store):
    matrix = training.training_matrix(store)
    pdf = matrix.toPandas()
    train_ids = {r.user_pseudo_id for r in training.split_assignment(store).collect() if r.split == "train"}
    assert set(pdf.user_pseudo_id) == train_ids
    assert (pdf.timeline_tenure_days >= 1).all()
    assert not pdf.primary_country.isna().any()
    weights = {r.is_churned: (r.n_rows, r.weight) for r in training.class_weights(matrix).collect()}
    n = len(pdf)
    assert sum(c * w for c, w in weights.values()) == pytest.approx(n)
    for label, (count, w) in weights.items():
        assert count == (pdf.is_churned == label).sum()
        assert w == pytest.approx(n / (2 * count))
    levels = training.country_levels(matrix).toPandas()
    counts = pdf.primary_country.value_counts()
    assert dict(zip(levels.primary_country, levels.n_rows)) == counts.to_dict()
    top = counts.max()
    assert levels[levels.is_baseline].primary_country.tolist() == [min(counts[counts == top].index)]


def test_class_weights_fail_on_one_class(spark):
    df = spark.createDataFrame([(1,), (1,)], "is_churned long")
    with pytest.raises(ValueError):
        training.class_weights(df)
