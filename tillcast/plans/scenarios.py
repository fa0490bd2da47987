"""What-if jobs that forecast sales with a registered model under alternative covariates, such as promotion plans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from tillcast.models import WeekAheadRegression
from tillcast.models.ridge import StandardisedRidge
from tillcast.operators.keys import deduplicate_strict
from tillcast.operators.profiling import union_all
from tillcast.panel import MARKDOWNS, ROW_KEY
from tillcast.plans import steps
from tillcast.runtime import map_concurrently
from tillcast.sources.csv_files import write_csv
from tillcast.sources.stored_table import write_new_version
from tillcast.sources.tables import COVARIATES, REQUESTS, Inputs
from tillcast.tracking.rankings import DEFAULT_ALIAS
from tillcast.tracking.registry import CANDIDATE, Registry

RIDGE_MODEL = "custom-regressor"


def scenario_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scenarios: Mapping[str, DataFrame | str],
    model_name: str = RIDGE_MODEL,
    alias: str = DEFAULT_ALIAS,
) -> DataFrame:
    """Forecast the requests under each covariate scenario with a registered model, without refitting it.

    `scenarios` maps names to DataFrames or Parquet paths with the `store_features` schema. `uplift` is the scenario
    forecast minus the forecast from the model's stored covariates. All rows are written to `tables/scenario_forecasts`,
    and store, department, week and overall totals to `reports/scenario_totals`. The registered model is not modified.
    """
    model = Registry(spark, output_dir).restore(model_name, alias)
    if getattr(model, "covariates", None) is None or not scenarios:
        raise ValueError(
            f"there must be a scenario, and {model_name}:{alias} must be a model that uses covariates"
        )
    requests_df = Inputs(spark, input_dir).read(REQUESTS)

    def predict_scenario(source: DataFrame | str) -> DataFrame:
        df = spark.read.parquet(source) if isinstance(source, str) else source
        covariates_df = deduplicate_strict(
            df.select(*model.covariates.columns), COVARIATES.copy_key
        )
        return (
            replace(model, covariates=covariates_df)
            .predict(requests_df)
            .select(*ROW_KEY, "yhat")
        )

    base_df, *scenario_dfs = map_concurrently(
        spark, predict_scenario, [model.covariates, *scenarios.values()]
    )
    union_df = union_all(
        df.withColumn("scenario", lit(name))
        for name, df in zip(scenarios, scenario_dfs, strict=True)
    )
    joined_df = union_df.join(
        base_df.withColumnRenamed("yhat", "base_yhat").hint("merge"), list(ROW_KEY)
    )
    result_df = joined_df.selectExpr(
        "scenario", *ROW_KEY, "base_yhat", "yhat", "yhat - base_yhat AS uplift"
    )
    result_df = spark.read.schema(result_df.schema).parquet(
        write_new_version(result_df, f"{output_dir}/tables/scenario_forecasts")
    )
    write_csv(_aggregate_totals(result_df), f"{output_dir}/reports/scenario_totals")
    return result_df


def promotion_scenario_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with no markdowns and with doubled holiday-week markdowns. See `scenario_forecast` for the result.

    The ridge forecaster is fitted and registered first, unless the output folder already has one.
    """
    inputs = Inputs(spark, input_dir)
    folder = steps.resolve_output_folder(spark, output_dir)
    if not (registry := Registry(spark, folder)).holds(RIDGE_MODEL):
        ridge = WeekAheadRegression(StandardisedRidge, {}, relative=False)
        metadata = steps.model_metadata("custom_regressor", ridge)
        registry.publish(ridge.fit(inputs.panel()), {RIDGE_MODEL: CANDIDATE}, metadata)

    factors = {
        "no_markdowns": lit(0),
        "holiday_push": when(col("is_holiday"), 2).otherwise(1),
    }
    scenarios = {
        name: inputs.read(COVARIATES).withColumns(
            {markdown: col(markdown) * factor for markdown in MARKDOWNS}
        )
        for name, factor in factors.items()
    }
    return scenario_forecast(spark, input_dir, folder, scenarios)


def _aggregate_totals(forecasts_df: DataFrame) -> DataFrame:
    grouping_sets = [["scenario", name] for name in ROW_KEY] + [["scenario"]]
    level = coalesce(
        *(when(grouping(name) == 0, name) for name in ROW_KEY), lit("all")
    ).alias("level")
    sums = (F.sum(name).alias(f"total_{name}") for name in ("yhat", "uplift"))
    return forecasts_df.groupingSets(grouping_sets, "scenario", *ROW_KEY).agg(
        level, *sums
    )
