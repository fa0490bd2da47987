"""Forecaster validation: expanding-window folds on shared dates, or one long holdout per series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillcast.functions import metrics
from tillcast.functions.arrays import array_mean, array_tail
from tillcast.models.base import FittedModel, Forecaster
from tillcast.models.direct import DirectNetwork, WindowModel
from tillcast.models.regression import WeekAheadModel, WeekAheadRegression
from tillcast.models.seasonal_naive import SeasonalNaive
from tillcast.operators.features import TrainingMatrix, training_matrix
from tillcast.operators.folds import Fold, time_folds, validation_rows
from tillcast.operators.profiling import union_all
from tillcast.operators.series import (
    filter_stores_and_depts,
    unpack,
    truncate_at_cutoff,
)
from tillcast.operators.windows import drop_holdout_rows, build_holdout
from tillcast.panel import (
    CONTEXT_LENGTH,
    FOLD_COUNT,
    FOLD_WEEKS,
    HORIZON,
    ROW_KEY,
    TARGET,
    WINDOWS,
    Panel,
)
from tillcast.runtime import MAX_CONCURRENT_ACTIONS, map_concurrently

BACKTEST_COLUMNS = ("ds", "fold", TARGET, "is_holiday", "yhat")
HOLDOUT_COLUMNS = (*ROW_KEY, "step", TARGET, "is_holiday", "yhat")
SERIES_PER_BUSY_CORE = 2000
# A lightweight fit caches at most a few kilobytes per series, but keeps its own histograms on the driver.
LIGHT_SERIES_PER_CORE, MAX_LIGHT_FITS = 25_000, 3


class WindowForecaster(Forecaster, Protocol):
    """A forecaster that predicts `horizon` steps from `context` past values."""

    context: int
    horizon: int

    def prepare(self, panel: Panel) -> Panel:
        """Add the per-row covariates that the model needs. These do not depend on sales."""

    def fit(self, panel: Panel) -> WindowModel:
        """Fit a model using only the data in `panel`."""


@dataclass(frozen=True)
class FoldProtocol:
    """Backtest configuration: the number and length of folds, with optional store and department filters."""

    folds: int = FOLD_COUNT
    weeks: int = FOLD_WEEKS
    stores: Sequence[int] = ()
    depts: Sequence[int] = ()

    def narrow(self, series_df: DataFrame) -> DataFrame:
        """Filter the series to the configured stores and departments."""
        return filter_stores_and_depts(series_df, self.stores, self.depts)

    def split(self, panel: Panel) -> list[Fold]:
        """Build the folds for a panel of already filtered series."""
        return time_folds(unpack(panel.series.select("ds")), self.folds, self.weeks)


def backtest(forecaster: Forecaster, panel: Panel, folds: Sequence[Fold]) -> DataFrame:
    """Return each validation row with its `fold`, actual and `yhat` from a model fitted only on that fold's history.

    The seasonal baseline is pure SQL, so all of its folds run in a single query plan.
    """
    if isinstance(forecaster, SeasonalNaive):
        cutoff = coalesce(*(when(fold.validates(), fold.train_end) for fold in folds))
        validation_df = validation_rows(unpack(panel.series), folds).withColumn(
            "cutoff", cutoff
        )
        return forecaster.at_own_cutoffs(panel, validation_df).select(
            *panel.spec.keys, *BACKTEST_COLUMNS
        )
    return score_folds(
        run_fits(panel, forecaster.fit, _training_panels(panel, folds)), panel, folds
    )


def fit_regressors(
    forecasters: Mapping[str, WeekAheadRegression],
    panel: Panel,
    folds: Sequence[Fold],
    precomputed_matrices: Sequence[TrainingMatrix] = (),
) -> dict[str, list[WeekAheadModel]]:
    """Fit each forecaster on each fold, for use with `score_folds`. Each fold's matrix is built once and shared.

    Any `precomputed_matrices` for these folds may contain more lags and windows than the forecasters use.
    """
    feature_configs = {
        (tuple(regressor.lags), tuple(regressor.windows), regressor.lags_by_calendar)
        for regressor in forecasters.values()
    }
    if len(feature_configs) != 1:
        raise ValueError("the forecasters must have the same lags and windows")
    (feature_config,) = feature_configs
    if precomputed_matrices:
        matrices = [
            matrix.narrowed(*feature_config[:2]) for matrix in precomputed_matrices
        ]
    else:
        train_panels = _training_panels(panel, folds)
        matrices = run_fits(
            panel,
            lambda train_panel: training_matrix(train_panel, *feature_config),
            train_panels,
            light=True,
        )

    if all(
        regressor.boosts_from_bins(matrix)
        for regressor, matrix in product(forecasters.values(), matrices)
    ):
        models_by_fold = run_fits(
            panel,
            partial(WeekAheadRegression.fit_in_turn, forecasters.values()),
            matrices,
            light=True,
        )
        return {
            name: [models[index] for models in models_by_fold]
            for index, name in enumerate(forecasters)
        }

    names, inputs = zip(*product(forecasters, matrices), strict=True)
    fitted = run_fits(
        panel,
        lambda name, matrix: (name, forecasters[name].fit_matrix(matrix)),
        names,
        inputs,
    )
    return {
        key: [model for name, model in fitted if name == key] for key in forecasters
    }


def horizon_holdout(forecaster: WindowForecaster, panel: Panel) -> DataFrame:
    """Hold out the last `horizon` rows of each sufficiently long series, fit without them, and forecast them.

    Forecasts are aligned with actuals by `step` rather than by date, because gaps in a series are ignored.
    """
    train_panel, holdout_df = _split_off_horizon(forecaster, panel)
    return _holdout_rows(forecaster.fit(train_panel), holdout_df)


def budget_holdouts(
    network: DirectNetwork, panel: Panel, budgets: Sequence[int]
) -> dict[int, DataFrame]:
    """Return the network's `horizon_holdout` result for each `max_steps` value in `budgets`."""
    train_panel, holdout_df = _split_off_horizon(network, panel)
    return {
        budget: _holdout_rows(model, holdout_df)
        for budget, model in network.fit_budgets(train_panel, budgets).items()
    }


def holdout_scores(
    scored_df: DataFrame, forecast_cols: Sequence[str] = ("yhat",)
) -> DataFrame:
    """Return one row per forecast column, named in `setting`, with the series count, row count and pooled errors."""
    series_count = count_if(col("step") == 1).alias("series_count")
    scores = (
        struct(lit(name).alias("setting"), series_count, *metrics.pooled_errors(name))
        for name in forecast_cols
    )
    return scored_df.agg(array(*scores).alias("scores")).select(inline("scores"))


def simple_holdout_scores(
    series_df: DataFrame, windows: Sequence[int] = (*WINDOWS, CONTEXT_LENGTH)
) -> DataFrame:
    """Compute `holdout_scores` in a single pass for baselines that need no training.

    'mean_n' repeats the mean of the latest n values, and 'seasonal' repeats the context window from its start.
    """
    context = col("context")
    baselines = {
        f"mean_{window}": array_mean(array_tail(context, window)) for window in windows
    }
    baselines["seasonal"] = F.slice(context, 1, HORIZON)
    scored_df = unpack(
        build_holdout(series_df)
        .withColumns(baselines)
        .select("step", TARGET, "is_holiday", *baselines)
    )
    return holdout_scores(scored_df, list(baselines))


def run_fits(
    panel: Panel, fit: Callable[..., Any], *inputs: Sequence[Any], light: bool = False
) -> list[Any]:
    """Map `fit` over inputs that are each roughly the size of the panel.

    Fits too small to saturate the cluster run concurrently. Large ones run sequentially to avoid evicting each other's
    cached rows. `light` fits cache little data, so they can overlap to use idle cores even on larger panels.
    """
    spark = panel.series.sparkSession
    cores = spark.sparkContext.defaultParallelism
    series_count = max(panel.series.count(), 1)
    concurrency = min(
        cores * SERIES_PER_BUSY_CORE // series_count, MAX_CONCURRENT_ACTIONS
    )
    light_concurrency = (
        min(cores * LIGHT_SERIES_PER_CORE // series_count, MAX_LIGHT_FITS)
        if light
        else 0
    )
    return map_concurrently(
        spark, fit, *inputs, width=max(concurrency, light_concurrency, 1)
    )


def _split_off_horizon(
    forecaster: WindowForecaster, panel: Panel
) -> tuple[Panel, DataFrame]:
    panel = forecaster.prepare(panel)
    train_panel = replace(
        panel, series=drop_holdout_rows(panel.series, forecaster.horizon)
    )
    return train_panel, build_holdout(
        panel.series, forecaster.horizon, forecaster.context
    )


def _holdout_rows(model: WindowModel, holdout_df: DataFrame) -> DataFrame:
    return unpack(model.forecast(holdout_df).select(*HOLDOUT_COLUMNS))


def _training_panels(panel: Panel, folds: Sequence[Fold]) -> list[Panel]:
    """Return the panel truncated at each fold's training cutoff."""
    return [
        replace(panel, series=truncate_at_cutoff(panel.series, fold.train_end))
        for fold in folds
    ]


def score_folds(
    models: Sequence[FittedModel], panel: Panel, folds: Sequence[Fold]
) -> DataFrame:
    """Forecast each fold's validation rows with its model. Sales are dropped before prediction, then joined back."""
    actuals_df = validation_rows(unpack(panel.series), folds)
    join_keys = [*panel.spec.keys, "ds"]

    def forecast_fold(model: FittedModel, fold: Fold) -> DataFrame:
        return model.predict(
            actuals_df.filter(fold.validates()).drop(TARGET, "fold")
        ).select(*join_keys, "yhat")

    forecasts_df = union_all(
        map_concurrently(panel.series.sparkSession, forecast_fold, models, folds)
    )
    return actuals_df.join(forecasts_df.hint("merge"), join_keys, "left").select(
        *panel.spec.keys, *BACKTEST_COLUMNS
    )
