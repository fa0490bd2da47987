"""Autocorrelation, partial autocorrelation and a unit-root test for every series of a panel.

Each operator takes packed series without null values. Values are processed in date order and date gaps are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tillcast.batches import from_flat, list_sizes, to_vectors
from tillcast.operators.profiling import weekly_means
from tillcast.panel import SEASON, SERIES, TARGET

# The 97.5% quantile of the standard normal distribution, for two-sided 95% confidence bands.
BAND_QUANTILE = 1.959964

ADF_MIN_LENGTH = 52
# MacKinnon's (1994) p-value approximation for a Dickey-Fuller regression with a constant: the valid range of the
# statistic, the cutoff between the two polynomials, and their coefficients in ascending order of degree.
ADF_RANGE = (-18.83, 2.74)
ADF_SWITCH = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# Relative tolerance below which differences are treated as floating-point rounding error.
ROUNDING_NOISE = 1e-12


def correlogram(
    series: DataFrame, max_lag: Column | int = SEASON, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return `acf`, `pacf` and their 95% confidence bands per series and `lag`, up to `max_lag` and below length `n`.

    `acf` is normalised by the full series' sum of squares, `pacf` solves the Yule-Walker equations, and `acf_band`
    uses Bartlett's formula. Constant series produce no rows.
    """
    acf_udf = arrow_udf(
        _compute_correlograms,
        "acf array<double>, acf_band array<double>, pacf array<double>",
    )
    n = size(TARGET)
    results = series.select(
        *keys,
        n.cast("bigint").alias("n"),
        acf_udf(TARGET, least(lit(max_lag), n - 1)).alias("result"),
    ).select(*keys, "n", "result.*")
    lags = results.select(
        *keys,
        "n",
        posexplode(arrays_zip("acf", "acf_band", "pacf")).alias("position", "at"),
    )
    pacf_band = (BAND_QUANTILE / sqrt("n")).alias("pacf_band")
    return lags.select(
        *keys, (col("position") + 1).alias("lag"), "n", "at.*", pacf_band
    )


def unit_root_test(series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant, returning `used_lag`, `adf_stat` and `p_value` per series.

    The lag order minimises AIC up to Schwert's bound. A small p-value is evidence against a unit root. All three are
    null if the series has fewer than `ADF_MIN_LENGTH` values, or its regression is singular or fits perfectly.
    """
    adf_udf = arrow_udf(
        _test_unit_roots, "used_lag int, adf_stat double, p_value double"
    )
    results = series.select(
        *keys, size(TARGET).cast("bigint").alias("n"), adf_udf(TARGET).alias("result")
    )
    return results.select(*keys, "n", "result.*")


def chain_variants(df: DataFrame, period: int = SEASON) -> DataFrame:
    """Return chain-wide weekly mean sales as two packed series: `variant` 'raw', and 'differenced' at lag `period`."""
    means = weekly_means(df.filter(col(TARGET).isNotNull()))
    chain_series = means.agg(
        sort_array(collect_list(struct("ds", "mean_sales")))["mean_sales"].alias("raw")
    )
    raw = col("raw")
    differenced = transform(
        F.slice(raw, period + 1, size(raw)), lambda value, idx: value - raw[idx]
    )
    variants = chain_series.select(
        explode(create_map(lit("raw"), raw, lit("differenced"), differenced)).alias(
            "variant", TARGET
        ),
        (greatest(array_max(raw), -array_min(raw)) * ROUNDING_NOISE).alias("noise"),
    )
    # Summation order varies between weeks, so equal means can differ by floating-point rounding error.
    is_constant = array_max(TARGET) - array_min(TARGET) <= col("noise")
    denoised = when(
        is_constant, array_repeat(array_min(TARGET), size(TARGET))
    ).otherwise(col(TARGET))
    return variants.select("variant", denoised.alias(TARGET))


def adf_p_value(statistic: float) -> float:
    """Return the approximate left-tail p-value of a Dickey-Fuller statistic under the unit-root null hypothesis."""
    if not ADF_RANGE[0] <= statistic <= ADF_RANGE[1]:
        return float(statistic > 0)
    coefficients = ADF_SMALL_P if statistic <= ADF_SWITCH else ADF_LARGE_P
    z_score = sum(
        coefficient * statistic**power for power, coefficient in enumerate(coefficients)
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2


def _compute_correlograms(values: pa.Array, max_lags: pa.Array) -> pa.Array:
    acf_vectors = [
        _autocorrelation(vector, lags)
        for vector, lags in zip(to_vectors(values), max_lags.to_pylist())
    ]
    sizes = np.array([len(vector) for vector in acf_vectors], dtype=np.int64)
    valid_mask = np.arange(sizes.max(initial=0)) < sizes[:, None]
    acf = np.zeros(valid_mask.shape)
    acf[valid_mask] = np.concatenate([np.empty(0), *acf_vectors])
    prev_sum_squares = np.cumsum(acf**2, axis=1) - acf**2
    band = BAND_QUANTILE * np.sqrt(
        (1 + 2 * prev_sum_squares) / np.maximum(list_sizes(values), 1)[:, None]
    )
    columns = [
        from_flat(matrix[valid_mask], sizes)
        for matrix in (acf, band, _durbin_levinson(acf, valid_mask))
    ]
    return pa.StructArray.from_arrays(columns, ["acf", "acf_band", "pacf"])


def _autocorrelation(values: np.ndarray, max_lag: int) -> np.ndarray:
    if max_lag < 1 or values.min() == values.max():
        return np.empty(0)
    scaled = (values - values[0]) / np.ptp(values)
    deviations = scaled - scaled.mean()
    lag_products = np.correlate(
        np.concatenate([deviations, np.zeros(max_lag)]), deviations
    )
    return lag_products[1:] / lag_products[0]


def _durbin_levinson(acf: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Compute the PACF (the last Yule-Walker coefficient of each order), vectorised over the rows of `acf`."""
    pacf = np.zeros_like(acf)
    coefficients = np.zeros_like(acf)
    variance = np.ones(len(acf))
    for order in range(acf.shape[1]):
        prev_coeffs = coefficients[:, :order]
        residual = acf[:, order] - (prev_coeffs * acf[:, :order][:, ::-1]).sum(axis=1)
        reflection_coeff = np.where(valid_mask[:, order], residual / variance, 0.0)
        prev_coeffs -= reflection_coeff[:, None] * prev_coeffs[:, ::-1]
        pacf[:, order] = coefficients[:, order] = reflection_coeff
        variance *= 1 - reflection_coeff**2
    return pacf


def _test_unit_roots(values: pa.Array) -> pa.Array:
    result_type = pa.struct(
        [
            ("used_lag", pa.int32()),
            ("adf_stat", pa.float64()),
            ("p_value", pa.float64()),
        ]
    )
    return pa.array(
        [_dickey_fuller(vector) for vector in to_vectors(values)], result_type
    )


def _dickey_fuller(values: np.ndarray) -> tuple[int | None, float | None, float | None]:
    if len(values) < ADF_MIN_LENGTH:
        return None, None, None
    max_order = math.ceil(12 * (len(values) / 100) ** 0.25)
    design = _adf_regression_matrix(values, max_order)
    # One QR factorisation covers all lag orders: the tail of R's last column gives each residual sum of squares.
    r_matrix = np.linalg.qr(design, mode="r")
    if np.abs(np.diag(r_matrix)[1:]).min() <= ROUNDING_NOISE * np.linalg.norm(values):
        return None, None, None
    rss = np.cumsum(r_matrix[::-1, -1] ** 2)[::-1][2:]
    order = int(np.argmin(len(design) * np.log(rss) + 2 * np.arange(max_order + 1)))

    # With the lagged level as the last regressor, its t-statistic follows from the bottom-right 2x2 block of R.
    design = _adf_regression_matrix(values, order)[
        :, [0, *range(2, order + 2), 1, order + 2]
    ]
    (pivot, projection), (_, residual) = np.linalg.qr(design, mode="r")[-2:, -2:]
    statistic = float(
        np.sign(pivot) * projection / abs(residual) * math.sqrt(len(design) - order - 2)
    )
    return order, statistic, adf_p_value(statistic)


def _adf_regression_matrix(values: np.ndarray, order: int) -> np.ndarray:
    """Build the ADF regression columns: constant, lagged level, `order` lagged differences, then target difference."""
    differences = sliding_window_view(np.diff(values), order + 1)[:, ::-1]
    return np.column_stack(
        [
            np.ones(len(differences)),
            values[order:-1],
            differences[:, 1:],
            differences[:, 0],
        ]
    )
