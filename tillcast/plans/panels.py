"""Jobs for generic panels with arbitrary keys and a time step in days, weeks or months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, isnotnull, lit, trunc

from tillcast.models import Forecaster, SeasonalNaive
from tillcast.models.evaluation import FoldProtocol, backtest
from tillcast.operators.joins import join_lookup
from tillcast.operators.profiling import union_all
from tillcast.operators.series import build_panel
from tillcast.operators.windows import build_future_grid
from tillcast.panel import FOLD_COUNT, FOLD_WEEKS, SEASON, PanelSpec, TimeStep
from tillcast.plans import steps
from tillcast.runtime import checkpoint, run_concurrently, map_concurrently
from tillcast.sources.stored_table import write_new_version
from tillcast.sources.tables import Inputs

DAILY_SHIPMENTS = PanelSpec(["series"], "ds", "y", step=TimeStep("day"), season=7)
MONTHLY_SHIPMENTS = replace(DAILY_SHIPMENTS, step=TimeStep("month"), season=12)


def described_panel_forecast(
    spark: SparkSession,
    input_dir: str,
    table: str,
    keys: Sequence[str],
    time: str,
    target: str,
    output_dir: str | None = None,
    holiday: str | None = None,
    step: str = "week",
    season: int = SEASON,
    fallbacks: Sequence[Sequence[str]] = (),
    folds: int = FOLD_COUNT,
    fold_length: int = FOLD_WEEKS,
    horizon: int = FOLD_WEEKS,
) -> DataFrame:
    """Backtest the seasonal baseline on any table in the input folder, and forecast each series `horizon` steps ahead.

    See `PanelSpec` for the options that describe the table, and `backtest_and_forecast` for the result and outputs.
    """
    spec = PanelSpec(
        keys, time, target, holiday, TimeStep.parse(step), season, fallbacks
    )
    df = Inputs(spark, input_dir).read_any(table)
    folder = steps.resolve_output_folder(spark, output_dir)
    return backtest_and_forecast(
        df, spec, folder, table, FoldProtocol(folds, fold_length), horizon
    )


def generic_panel_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest and forecast shipped quantity per supplier, as both a 'daily' and a 'monthly' panel.

    Line items without a supplier name, a date or a finite quantity are dropped. Days without shipments are not filled.
    """
    inputs = Inputs(spark, input_dir)
    folder = steps.resolve_output_folder(spark, output_dir)
    items_df = inputs.read_any("lineitem").selectExpr(
        "l_suppkey", "date(l_shipdate) AS ds", "double(l_quantity) AS y"
    )
    suppliers_df = (
        inputs.read_any("supplier")
        .selectExpr("s_suppkey AS l_suppkey", "s_name AS series")
        .dropna()
    )
    items_df = items_df.filter(isnotnull("ds") & (F.abs("y") < float("inf")))
    shipments_df = join_lookup(items_df, suppliers_df, ["l_suppkey"], "inner")
    daily_df = checkpoint(
        shipments_df.groupBy("series", "ds").agg(F.sum("y").alias("y"))
    )
    monthly_df = daily_df.groupBy("series", trunc("ds", "month").alias("ds")).agg(
        F.sum("y").alias("y")
    )

    def process_panel(name: str, df: DataFrame, spec: PanelSpec) -> DataFrame:
        return backtest_and_forecast(df, spec, folder, name).select(
            lit(name).alias("panel"), "*"
        )

    specs = DAILY_SHIPMENTS, MONTHLY_SHIPMENTS
    return union_all(
        map_concurrently(
            spark, process_panel, ("daily", "monthly"), (daily_df, monthly_df), specs
        )
    )


def backtest_and_forecast(
    df: DataFrame,
    spec: PanelSpec,
    folder: str,
    name: str,
    protocol: FoldProtocol = FoldProtocol(),
    horizon: int = FOLD_WEEKS,
    forecaster: Forecaster | None = None,
) -> DataFrame:
    """Return keys, time, `fold`, target and `yhat` for the validation rows, plus future forecasts as fold 0.

    The fold report is logged in `folder` under `name`, and fold 0 is written to `tables/<name>_forecasts`. Input column
    names are preserved. `forecaster` defaults to the seasonal baseline; `FixedLinear` is also supported.
    """
    spark = df.sparkSession
    panel = build_panel(df, spec)
    forecaster, splits = forecaster or SeasonalNaive(spec.season), protocol.split(panel)

    def run_backtest() -> DataFrame:
        scored_df = checkpoint(backtest(forecaster, panel, splits))
        run = steps.validation_run(
            spark, folder, name, asdict(spec) | asdict(protocol) | forecaster.settings()
        )
        steps.record_backtest(run, scored_df, splits)
        return scored_df

    def run_forecast() -> DataFrame:
        grid_df = build_future_grid(
            panel.series.withColumn("last_ds", array_max("ds")), horizon, panel.spec
        ).drop("step")
        future_df = checkpoint(forecaster.fit(panel).predict(grid_df))
        write_new_version(
            spec.with_own_names(future_df), f"{folder}/tables/{name}_forecasts"
        )
        return future_df.withColumn("fold", lit(0))

    scored_df, future_df = run_concurrently(spark, run_backtest, run_forecast)
    return spec.with_own_names(
        scored_df.drop("is_holiday").unionByName(future_df, allowMissingColumns=True)
    )
