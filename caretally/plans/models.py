"""A learned alternative to whole-table median imputation of suppressed metrics.

Every kept metric is predicted from the same report's other metrics by a linear
model.  Sentinels and NULLs are both "missing": a missing feature stands at its
median and raises a flag that has a weight of its own, so a report with gaps still
gets a prediction.

All models come from one pass over the reports: tasks add up the products of the
features, once for each metric over the reports that carry it, and the sums are solved
as normal equations.  Their number depends on the columns alone.  Another pass over the
reports held out from fitting measures the errors, beside those of the median that
cleaning would impute.

Reports are split by a hash of (hospital, week), the same on every run and cluster.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions.casts import metric_float
from caretally.operators.cleaning import APPROX, cleaning_statistics, type_reports
from caretally.operators.filters import reported
from caretally.plans import common
from caretally.sources.store import TableStore

HOLDOUT_BUCKETS = 5
# Share of a feature's own sum that is added to it, so that equal columns can be solved.
RIDGE = 1e-6

MODEL_SCHEMA = ("column_name string, intercept double, weights map<string, double>, "
                "train_rows bigint, test_rows bigint, rmse_model double, rmse_median double, "
                "mae_model double, mae_median double")


def _held_out() -> Column:
    return F.pmod(F.xxhash64(S.HOSPITAL_PK, S.COLLECTION_WEEK), F.lit(HOLDOUT_BUCKETS)) == 0


@dataclass
class Model:
    """Linear models of ``metrics``; ``centres`` are the values that missing features take.

    ``weights[t]`` belongs to metric ``t``: a constant, one weight per metric (of its
    distance from the centre) and one per missing metric.  Its own are 0.
    """

    metrics: list[str]
    centres: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def features(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The feature rows of a batch of metrics, and which metrics are present."""
        values = np.column_stack([batch.column(m).to_numpy(zero_copy_only=False).astype(float)
                                  for m in self.metrics])
        present = ~np.isnan(values)
        return np.hstack([np.ones((len(values), 1)), np.where(present, values - self.centres, 0),
                          ~present]), present

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Every metric's predicted value; counts and averages are never negative."""
        return np.maximum(features @ self.weights.T + self.centres, 0)


def model_inputs(raw: DataFrame) -> tuple[DataFrame, list[str], dict]:
    """Raw keys with typed metrics, sentinels made NULL; the kept metrics; cleaning's medians."""
    typed = type_reports(raw)
    metrics = S.numeric_metric_columns(typed)
    stats = cleaning_statistics(typed, metrics, metrics, median=APPROX)
    usable = [m for m in metrics if m not in stats.dropped]
    return _keyed_values(raw, usable), usable, stats.medians


def _keyed_values(raw: DataFrame, metrics: list[str]) -> DataFrame:
    values = {m: metric_float(m, raw.schema[m].dataType) for m in metrics}
    return raw.select(S.HOSPITAL_PK, S.COLLECTION_WEEK, *[
        F.when(reported(v), v).alias(m) for m, v in values.items()])


def _products(values: DataFrame, model: Model) -> np.ndarray:
    """Per metric, the summed products of the features of the reports that carry it.

    The metric's own distance from its centre is one of the features.
    """
    size = 1 + 2 * len(model.metrics)

    def add_up(batches):
        total = np.zeros((len(model.metrics), size, size))
        for batch in batches:
            features, present = model.features(batch)
            for t in range(len(model.metrics)):
                own = features[present[:, t]]
                total[t] += own.T @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "sum"])

    # One row per metric and pair of features reaches the Spark driver.
    rows = (values.select(*model.metrics).mapInArrow(add_up, "place long, sum double")
            .groupBy("place").agg(F.sum("sum").alias("sum")).toArrow())
    out = np.zeros(len(model.metrics) * size * size)
    out[rows["place"].to_numpy()] = rows["sum"].to_numpy()
    return out.reshape(len(model.metrics), size, size)


def fit(values: DataFrame, metrics: list[str]) -> tuple[Model, np.ndarray]:
    """The models of all ``metrics`` and the number of reports each was fitted on."""
    row = values.agg(*[F.percentile_approx(m, 0.5).alias(m) for m in metrics]).first()
    model = Model(metrics, np.array([float(row[m] or 0.0) for m in metrics]))
    products = _products(values.where(~_held_out()), model)
    weights = np.zeros((len(metrics), products.shape[1]))
    for t, sums in enumerate(products):
        own = 1 + t
        others = [i for i in range(len(sums)) if i not in (own, own + len(metrics))]
        left = sums[np.ix_(others, others)]
        left = left + np.diag(RIDGE * np.diag(left))
        weights[t, others] = np.linalg.lstsq(left, sums[others, own], rcond=None)[0]
    model.weights = weights
    return model, products[:, 0, 0].astype(int)


def errors(values: DataFrame, model: Model, medians: dict) -> list[tuple]:
    """Per metric on held-out reports: number, then RMSE and MAE of the model and the median."""
    baseline = np.array([float(medians.get(m) or 0.0) for m in model.metrics])

    def measure(batches):
        total = np.zeros((len(model.metrics), 5))
        for batch in batches:
            features, present = model.features(batch)
            truth = features[:, 1:1 + len(model.metrics)] + model.centres
            off = np.where(present, model.predict(features) - truth, 0)
            plain = np.where(present, baseline - truth, 0)
            total += np.column_stack([present.sum(axis=0), (off ** 2).sum(axis=0),
                                      (plain ** 2).sum(axis=0), np.abs(off).sum(axis=0),
                                      np.abs(plain).sum(axis=0)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(model.metrics), *map(pa.array, total.T)], ["m", "n", "a", "b", "c", "d"])

    rows = (values.where(_held_out()).select(*model.metrics)
            .mapInArrow(measure, "m string, n double, a double, b double, c double, d double")
            .groupBy("m").agg(*[F.sum(c).alias(c) for c in "nabcd"]).collect())
    found = {r["m"]: r for r in rows}
    out = []
    for m in model.metrics:
        r = found.get(m)
        n = int(r["n"]) if r else 0
        out.append((n, *[(r[c] / n) ** 0.5 for c in "ab"], *[r[c] / n for c in "cd"])
                   if n else (0, None, None, None, None))
    return out


def metric_imputation_model(raw: DataFrame) -> tuple[Model, DataFrame]:
    """Fit a model of every kept metric; returns it and a table with one row per metric.

    The table holds the weights by name (``x`` for a metric's distance from its centre,
    ``x missing`` for its flag), the reports fitted and tested on, and the errors.
    """
    values, usable, medians = model_inputs(raw)
    model, fitted = fit(values, usable)
    names = [*usable, *[f"{m} missing" for m in usable]]
    rows = [(m, float(w[0] + model.centres[t]), dict(zip(names, map(float, w[1:]), strict=True)),
             int(fitted[t]), *found)
            for t, (m, w, found) in enumerate(zip(usable, model.weights,
                                                  errors(values, model, medians), strict=True))]
    return model, raw.sparkSession.createDataFrame(rows, MODEL_SCHEMA)


def predicted_values(raw: DataFrame, model: Model) -> DataFrame:
    """One row per suppressed or missing value: the report's raw key, the metric, its prediction."""
    values = _keyed_values(raw, model.metrics)
    keys = [values.schema[k].dataType.simpleString() for k in (S.HOSPITAL_PK, S.COLLECTION_WEEK)]

    def run(batches):
        for batch in batches:
            features, present = model.features(batch)
            row, metric = np.nonzero(~present)
            yield pa.RecordBatch.from_arrays(
                [batch.column(S.HOSPITAL_PK).take(pa.array(row)),
                 batch.column(S.COLLECTION_WEEK).take(pa.array(row)),
                 pa.array(model.metrics).take(pa.array(metric)),
                 pa.array(model.predict(features)[row, metric])],
                [S.HOSPITAL_PK, S.COLLECTION_WEEK, "column_name", "predicted"])

    return values.mapInArrow(run, f"{S.HOSPITAL_PK} {keys[0]}, {S.COLLECTION_WEEK} {keys[1]}, "
                                  "column_name string, predicted double")


def impute_with_model(typed: DataFrame, model: Model) -> DataFrame:
    """``typed`` reports with every suppressed or missing modelled metric predicted."""
    places = [typed.columns.index(m) for m in model.metrics]

    def run(batches):
        for batch in batches:
            columns = list(batch.columns)
            values = [np.where(v == S.SENTINEL, np.nan, v) for v in (
                columns[i].to_numpy(zero_copy_only=False).astype(float) for i in places)]
            features, present = model.features(pa.RecordBatch.from_arrays(
                [pa.array(v) for v in values], model.metrics))
            predicted = model.predict(features)
            for t, i in enumerate(places):
                columns[i] = pa.array(np.where(present[:, t], values[t], predicted[:, t]))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return typed.mapInArrow(run, typed.schema)


def run_metric_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted value for every suppressed or missing metric, beside the model's errors."""
    raw = common.raw_reports(spark, data_dir)
    model, described = metric_imputation_model(raw)
    table = TableStore.default(spark).table("metric_imputation_model")
    table.commit(described)
    return predicted_values(raw, model).join(F.broadcast(table.read(described.schema).select(
        "column_name", "rmse_model", "rmse_median", "mae_model", "mae_median")), "column_name")
