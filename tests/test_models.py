"""The learned imputation beats the whole-table median on held-out reports."""

import numpy as np
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.operators.cleaning import type_reports
from caretally.plans import common
from caretally.plans import models as MD


def test_models_beat_the_median_on_held_out_reports(spark, sf001):
    raw = common.raw_reports(spark, sf001)
    model, described = MD.metric_imputation_model(raw)
    out = {r["column_name"]: r for r in described.collect()}
    assert list(out) == model.metrics and len(out) > 15
    for name, r in out.items():
        assert r["test_rows"] > 0 and r["train_rows"] > r["test_rows"]
        assert r["weights"][name] == 0 == r["weights"][f"{name} missing"]
    assert sum(r["rmse_model"] < r["rmse_median"] for r in out.values()) >= len(out) - 1
    assert out[S.ICU_BEDS_USED]["rmse_model"] < 0.5 * out[S.ICU_BEDS_USED]["rmse_median"]

    typed = type_reports(raw)
    filled = MD.impute_with_model(typed, model)
    assert filled.schema == typed.schema and filled.count() == typed.count()
    assert filled.where(" OR ".join(f"{m} IS NULL OR {m} = {S.SENTINEL}"
                                    for m in model.metrics)).count() == 0
    kept = typed.where(F.col(S.ADULT_COVID_AVG) != S.SENTINEL).select(S.ADULT_COVID_AVG)
    assert kept.exceptAll(filled.select(S.ADULT_COVID_AVG)).count() == 0


def test_summed_products_solve_like_least_squares(spark, sf0001):
    values, usable, _ = MD.model_inputs(common.raw_reports(spark, sf0001))
    model, _ = MD.fit(values, usable)
    batch = values.where(~MD._held_out()).select(*usable).toArrow().combine_chunks().to_batches()[0]
    features, present = model.features(batch)
    t = usable.index(S.ICU_BEDS_USED)
    others = [i for i in range(features.shape[1]) if i not in (1 + t, 1 + t + len(usable))]
    rows, truth = features[present[:, t]][:, others], features[present[:, t], 1 + t]
    best = np.linalg.lstsq(rows, truth, rcond=None)[0]
    own = np.sum((rows @ model.weights[t, others] - truth) ** 2)
    assert own <= 1.001 * np.sum((rows @ best - truth) ** 2) + 1e-6


def test_every_missing_value_of_every_kept_metric_is_predicted(spark, sf0001):
    values, usable, _ = MD.model_inputs(common.raw_reports(spark, sf0001))
    missing = values.agg(*[F.count_if(F.col(m).isNull()).alias(m) for m in usable]).first()
    rows = MD.run_metric_imputation_model(spark, sf0001).collect()
    found = {m: sum(r["column_name"] == m for r in rows) for m in usable}
    assert found == {m: missing[m] for m in usable}
    assert all(r["predicted"] >= 0 for r in rows)
    keys = {tuple(r) for r in values.select(S.HOSPITAL_PK, S.COLLECTION_WEEK).collect()}
    assert {(r[S.HOSPITAL_PK], r[S.COLLECTION_WEEK]) for r in rows} <= keys
