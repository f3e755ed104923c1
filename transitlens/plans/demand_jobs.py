"""Demand-model jobs of a data folder: features, label, split, fit, compare, save, score.

Fitted trees are stored per state of the data folder in the workspace, so the
questions that need "the fitted model" (predictions, importances, scoring,
what-if curves) reuse one fit of the same data, seed and settings instead of
boosting 200 rounds each time.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import analytics, demand
from transitlens.plans import mart_store, models, storage
from transitlens.plans.settings import Settings
from transitlens.plans.warehouse import Warehouse

SCENARIO = {"month": 1, "precip_mm": 10.0, "temp_c": 25.0}
RAIN_CURVE = {"iso_dow": 3, "month": 1, "temp_c": 25.0, "precips": [float(p) for p in range(0, 61, 5)]}
RELOAD_TOLERANCE = 1e-6


def _model_store(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where models of one job are kept, apart for every state of the landed tables and all settings."""
    state = mart_store.input_state(spark, data_dir, Settings.of(spark))
    return storage.workspace(spark, data_dir, "models", name, state)


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def _supplied(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse whose fact can be read several times: from the stored marts, or from stored supply by trip.

    Route-days are many times the landed rows, so they are made anew by each reader, not stored.
    """
    storage.checkpoint_root(spark)
    wh = _wh(spark, data_dir).with_stored_marts()
    return wh if "route_day_fact" in wh.__dict__ else wh.checkpoint("trip_supply", "pattern_dates", "dim_weather")


def labelled_split(wh: Warehouse) -> DataFrame:
    feats = demand.demand_features(wh.route_day_fact, wh.dim_date, wh.dim_weather)
    labelled = demand.synthetic_demand_label(feats, wh.settings.seed)
    return demand.temporal_split(labelled, wh.settings.cutoff)


def _params_key(wh: Warehouse) -> str:
    return json.dumps(
        {"gbt": demand.GBT_PARAMS, "features": demand.FEATURES, **{k: str(v) for k, v in asdict(wh.settings).items()}},
        sort_keys=True,
    )


def _fit_and_store(wh: Warehouse, split: DataFrame, store: str, winner: str | None = None):
    spark = wh.spark
    model = demand.fit_gbt(split, wh.settings.seed)
    valid = split.where(F.col("split") == "valid")
    m = demand.regression_metrics(demand.score(model, valid)).first()
    n_train = split.where(F.col("split") == "train").count()
    meta = models.metadata_frame(
        spark,
        seed=wh.settings.seed,
        target=demand.TARGET,
        features=demand.FEATURES,
        val_mae=m["mae"],
        val_rmse=m["rmse"],
        winner=winner,
        n_train=n_train,
        params=_params_key(wh),
    )
    models.save_model(model, meta, store)
    return model, meta


def fitted_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """(model, metadata, split rows): the stored fit for this data, fitting it when absent."""
    wh = _supplied(spark, data_dir)
    split = labelled_split(wh)
    store = _model_store(spark, data_dir, "fitted")
    found = models.latest_model(spark, store)
    if found is not None:
        model, meta = found
        same = models.metadata_value(meta, "params") == _params_key(wh)
        n_train = split.where(F.col("split") == "train").count()
        if same and models.metadata_value(meta, "n_train") == n_train:
            return model, meta, split
    model, meta = _fit_and_store(wh, split, store)
    return model, meta, split


# questions ----------------------------------------------------------------------------------
def demand_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-day feature table of the demand model."""
    wh = _wh(spark, data_dir).with_stored_marts()
    return demand.demand_features(wh.route_day_fact, wh.dim_date, wh.dim_weather)


def synthetic_demand_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table plus the simulated target (seed 42)."""
    wh = _wh(spark, data_dir).with_stored_marts()
    feats = demand.demand_features(wh.route_day_fact, wh.dim_date, wh.dim_weather)
    return demand.synthetic_demand_label(feats, wh.settings.seed)


def temporal_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/valid tag of every labelled route-day (cutoff 2026-03-01)."""
    return labelled_split(_wh(spark, data_dir).with_stored_marts()).select("route_id", "date", "split")


def route_mean_baseline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-mean baseline predictions for every labelled row."""
    return demand.route_mean_baseline(labelled_split(_supplied(spark, data_dir)))


def regression_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of the baseline on validation rows."""
    base = demand.route_mean_baseline(labelled_split(_supplied(spark, data_dir)))
    return demand.regression_metrics(base.where(F.col("split") == "valid"))


def train_gbt_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of the validation rows."""
    model, _, split = fitted_model(spark, data_dir)
    valid = split.where(F.col("split") == "valid")
    return demand.score(model, valid).select("route_id", "date", demand.TARGET, "prediction")


def feature_importances_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the seven features in the fitted trees."""
    model, _, _ = fitted_model(spark, data_dir)
    return demand.feature_importances(model, spark)


SAVED_METADATA_COLUMNS = [
    "version", "model_type", "trained_at", "seed", "target", "target_is_simulated",
    "features", "val_mae", "val_rmse",
]


def save_and_reload_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted trees with metadata, reload them, and check predictions agree."""
    model, meta, split = fitted_model(spark, data_dir)
    store = _model_store(spark, data_dir, "saved")
    models.save_model(model, meta, store)
    reloaded, reloaded_meta = models.latest_model(spark, store)
    # Predictions depend on the features alone, so rows that share them are compared once.
    valid = split.where(F.col("split") == "valid").select(*demand.FEATURES).distinct().checkpoint()
    both = demand.score(reloaded, demand.score(model, valid).withColumnRenamed("prediction", "_before"))
    worst = both.agg(F.max(F.abs(F.col("prediction") - F.col("_before")))).first()[0]
    if worst is not None and worst > RELOAD_TOLERANCE:
        raise AssertionError(f"reloaded model differs by {worst}")
    return reloaded_meta.select(*SAVED_METADATA_COLUMNS)


def _typical(wh: Warehouse) -> DataFrame:
    return analytics.typical_route_supply(None, wh.dim_route, means=wh.route_means)


def scenario_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if rows per route and weekday: January, 10 mm of rain, 25 degrees."""
    return demand.scenario_features(_typical(_wh(spark, data_dir)), **SCENARIO)


def rain_sensitivity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted demand per route as rain goes from 0 to 60 mm (Wednesday, January, 25 degrees)."""
    store = _model_store(spark, data_dir, "saved")
    if models.latest_model(spark, store) is None:
        save_and_reload_model_query(spark, data_dir).collect()
    model, _ = models.latest_model(spark, store)
    grid = demand.rain_grid_features(_typical(_wh(spark, data_dir)), **RAIN_CURVE)
    return demand.score(model, grid).select(
        "route_id", F.col("precip_total_mm").alias("precip_mm"), "rained", "prediction"
    )


def train_demand_models(wh: Warehouse, store: str, runs_dir: str) -> DataFrame:
    """Fit baseline and trees on the warehouse's fact, compare them, save the trees in ``store`` and log the run.

    Returns one row for each model with its rows, errors and whether it wins.
    """
    spark = wh.spark
    storage.checkpoint_root(spark)
    split = labelled_split(wh)
    n_train, n_valid = split.agg(*(F.count_if(F.col("split") == part) for part in ("train", "valid"))).first()
    base = demand.regression_metrics(
        demand.route_mean_baseline(split).where(F.col("split") == "valid")
    ).first()
    model = demand.fit_gbt(split, wh.settings.seed)
    gbt = demand.regression_metrics(demand.score(model, split.where(F.col("split") == "valid"))).first()
    gbt_wins = base["rmse"] is None or (gbt["rmse"] is not None and gbt["rmse"] <= base["rmse"])
    params = _params_key(wh)
    meta = models.metadata_frame(
        spark, seed=wh.settings.seed, target=demand.TARGET, features=demand.FEATURES,
        val_mae=gbt["mae"], val_rmse=gbt["rmse"], winner="gbt" if gbt_wins else "baseline", n_train=n_train,
        params=params,
    )
    models.save_model(model, meta, store)
    rows = [
        ("baseline", n_train, n_valid, base["mae"], base["rmse"], not gbt_wins),
        ("gbt", n_train, n_valid, gbt["mae"], gbt["rmse"], gbt_wins),
    ]
    result = spark.createDataFrame(
        rows, "model string, n_train bigint, n_valid bigint, mae double, rmse double, winner boolean"
    )
    run_id = F.lit(storage.new_version()[2:]).alias("run_id")
    logged = {
        "metrics": result.select(run_id, "*", F.lit(params).alias("params"), F.current_timestamp().alias("logged_at")),
        "importances": demand.feature_importances(model, spark).select(run_id, "*"),
    }
    for name, table in logged.items():
        table.coalesce(1).write.mode("append").parquet(f"{runs_dir}/{name}")
    return result


def train_demand_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the demand models of a data folder."""
    wh = _supplied(spark, data_dir)
    return train_demand_models(wh, _model_store(spark, data_dir, "demand_gbt"), storage.workspace(spark, data_dir, "runs"))


def score_demand_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every route-day with the model stored by the training job; write the scores."""
    store = _model_store(spark, data_dir, "demand_gbt")
    found = models.latest_model(spark, store)
    if found is None:
        train_demand_models_query(spark, data_dir)
        found = models.latest_model(spark, store)
    model, meta = found
    order = list(models.metadata_value(meta, "features"))
    feats = demand_features_query(spark, data_dir)
    scored = demand.score(model, feats, order).select("route_id", "date", "prediction")
    return storage.publish(scored, storage.workspace(spark, data_dir, "scores", "demand"))
