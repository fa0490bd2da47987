"""Jobs that fit a statistical model to each series and score it on the series' last `weeks` rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, least, lit, when

from tillcast.models.per_series import (
    SeriesMethod,
    evaluate_series,
    forecast_with_winners,
)
from tillcast.models.sarima import Sarima
from tillcast.models.seasonal_naive import SeasonalNaive
from tillcast.models.trend_seasonal import TrendSeasonal
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.profiling import top_series, union_all
from tillcast.operators.series import (
    distinct_by_series,
    filter_series,
    series_length,
    pack,
    scalar_columns,
)
from tillcast.operators.submission import fill_template
from tillcast.panel import FOLD_WEEKS, ROW_KEY, SEASON, SERIES, TARGET
from tillcast.plans.steps import Params, resolve_output_folder, write_submission
from tillcast.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    create_small_dataframe,
)
from tillcast.sources.tables import HISTORY, HOLIDAYS, REQUESTS, Inputs
from tillcast.tracking.runs import Run

# Number of top-selling series to evaluate per method when the caller specifies none.
TOP_SERIES = {"sarima": 3, "trend_seasonal": 5}
_SELECTION_COLUMNS = ("n_rows", "winner", "holdout_wmae")


def sarima_series_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weeks: int = FOLD_WEEKS,
    period: int = SEASON,
) -> DataFrame:
    """Fit a seasonal ARIMA model per series, return each series' status and WMAE, and log the mean WMAE."""
    series = Inputs(spark, input_dir).observed_series()
    return _evaluate(
        resolve_output_folder(spark, output_dir),
        "sarima_all_series",
        series,
        Sarima(period),
        weeks,
    )


def trend_seasonal_series_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weeks: int = FOLD_WEEKS,
) -> DataFrame:
    """Fit trend, yearly seasonality and holidays per series, return each status and WMAE, and log the mean WMAE."""
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    method = _build_methods(inputs, SEASON)["trend_seasonal"]
    return _evaluate(
        folder, "trend_seasonal_all_series", inputs.observed_series(), method, weeks
    )


def per_series_best_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weeks: int = FOLD_WEEKS,
    period: int = SEASON,
) -> DataFrame:
    """Select the best statistical model per series by holdout WMAE, refit it on all rows and forecast the requests.

    Falls back to the seasonal naive baseline where neither model can forecast. Logs the selected models and writes
    the submission.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    methods = _build_methods(inputs, period)
    panel = inputs.sales_panel(inputs.observed_series())
    best_methods = checkpoint(_select_best_methods(panel.series, methods, weeks))
    model_forecasts = forecast_with_winners(
        best_methods.select(*ROW_KEY, TARGET, *_SELECTION_COLUMNS),
        inputs.read(REQUESTS),
        methods,
    )
    with_fallback = (
        SeasonalNaive()
        .fit(panel)
        .attach(checkpoint(model_forecasts))
        .fillna({"n_rows": 0})
    )
    method_col = (
        when(col("source") == "model", col("winner"))
        .otherwise("seasonal_naive")
        .alias("method")
    )
    forecasts = checkpoint(
        with_fallback.select(*ROW_KEY, "n_rows", method_col, "holdout_wmae", "yhat")
    )

    settings = {"weeks": weeks} | {
        name: method.settings() for name, method in methods.items()
    }
    run = Run(spark, folder, "per_series_best", "classical", "submission", settings)
    request_counts = dict.fromkeys([*methods, "seasonal_naive"], 0) | dict(
        forecasts.groupBy("method").count().collect()
    )
    run_concurrently(
        spark,
        lambda: run.log_metrics(
            {f"requests_{name}": count for name, count in request_counts.items()}
        ),
        lambda: run.log_table(
            "series", best_methods.select(*scalar_columns(best_methods)), SERIES
        ),
        lambda: write_submission(
            checkpoint(fill_template(forecasts)), folder, "per-series-best"
        ),
    )
    return forecasts


def selected_series_experiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    series: Sequence[tuple[int, int]] = (),
    weeks: int = FOLD_WEEKS,
    period: int = SEASON,
) -> DataFrame:
    """Compare the two statistical models on the top-selling series, or on the given (store, dept) pairs."""
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    methods = _build_methods(inputs, period)
    history, series_limits = (
        inputs.read(HISTORY).filter(col(TARGET).isNotNull()),
        TOP_SERIES,
    )
    if series:
        history = filter_series(
            history, create_small_dataframe(spark, series, "store bigint, dept bigint")
        )
        series_limits = dict.fromkeys(TOP_SERIES, len(series))
    max_series = max(series_limits.values())
    ranks = top_series(
        distinct_by_series(history.drop("is_holiday")), max_series
    ).select(*SERIES, "sales_rank")
    selected_series = checkpoint(
        pack(
            history.join(broadcast_if_small(ranks, max_series), list(SERIES)),
            keys=ranks.columns,
        )
    )

    def evaluate_method(name: str, method: SeriesMethod) -> DataFrame:
        method_series = selected_series.filter(col("sales_rank") <= series_limits[name])
        results = _evaluate(
            folder,
            f"{name}_selected_series",
            method_series,
            method,
            weeks,
            {"series": series},
        )
        return results.select(lit(name).alias("method"), "*").drop("forecasts")

    results = union_all(
        map_concurrently(spark, evaluate_method, methods, methods.values())
    )
    return results.withColumn(
        "method_mean_wmae", avg("wmae").over(Window.partitionBy("method"))
    )


def _build_methods(inputs: Inputs, period: int) -> dict[str, SeriesMethod]:
    inputs.require(HISTORY, HOLIDAYS)
    return {
        "sarima": Sarima(period),
        "trend_seasonal": TrendSeasonal.for_calendar(inputs.read(HOLIDAYS)),
    }


def _select_best_methods(
    series: DataFrame, methods: Mapping[str, SeriesMethod], weeks: int
) -> DataFrame:
    """Add per-method status and WMAE plus `_SELECTION_COLUMNS` to the packed series. Ties go to the first method."""
    scored = series
    for name, method in methods.items():
        result_cols = (
            col(column).alias(f"{name}_{column}") for column in ("status", "wmae")
        )
        scored = scored.join(
            evaluate_series(series, method, weeks)
            .select(*SERIES, *result_cols)
            .hint("merge"),
            list(SERIES),
        )
    scores = {name: col(f"{name}_wmae") for name in methods}
    min_wmae = least(*scores.values())
    best_method = coalesce(
        *(when(score == min_wmae, name) for name, score in scores.items())
    )
    return scored.withColumns(
        dict(
            zip(
                _SELECTION_COLUMNS,
                (series_length().cast("bigint"), best_method, min_wmae),
                strict=True,
            )
        )
    )


def _evaluate(
    folder: str,
    run_name: str,
    series: DataFrame,
    method: SeriesMethod,
    weeks: int,
    scope: Params = None,
) -> DataFrame:
    settings = {**method.settings(), "weeks": weeks, **(scope or {})}
    run = Run(
        series.sparkSession,
        folder,
        run_name,
        "classical",
        "series_evaluation",
        settings,
    )
    results = checkpoint(evaluate_series(series, method, weeks))
    summary = results.agg(
        F.count("wmae").alias("series_ok"), avg("wmae").alias("mean_series_wmae")
    )
    run_concurrently(
        run.spark,
        lambda: run.log_metrics(summary.first().asDict()),
        lambda: run.log_table(
            "series", results.select(*SERIES, "status", "wmae"), SERIES
        ),
    )
    return results
