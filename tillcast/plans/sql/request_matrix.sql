-- The 61 features of every request, from the history alone and filled with the training medians.
WITH history AS (SELECT DISTINCT * FROM sales_history),
requests AS (SELECT DISTINCT * FROM forecast_requests),
covariates AS (SELECT DISTINCT * FROM store_features),
joined AS (
    SELECT *
    FROM history
    LEFT JOIN (SELECT * EXCLUDE (is_holiday) FROM covariates) USING (store, ds)
    LEFT JOIN stores USING (store)
),
derived AS (
    SELECT store, dept, ds, weekly_sales, is_holiday,
           coalesce(temperature, median(temperature) OVER own_store, median(temperature) OVER ()) AS temperature,
           coalesce(fuel_price, median(fuel_price) OVER own_store, median(fuel_price) OVER ()) AS fuel_price,
           coalesce(markdown1, 0) AS markdown1,
           coalesce(markdown2, 0) AS markdown2,
           coalesce(markdown3, 0) AS markdown3,
           coalesce(markdown4, 0) AS markdown4,
           coalesce(markdown5, 0) AS markdown5,
           coalesce(cpi, median(cpi) OVER own_store, median(cpi) OVER ()) AS cpi,
           coalesce(unemployment, median(unemployment) OVER own_store, median(unemployment) OVER ()) AS unemployment,
           coalesce(store_size::DOUBLE, median(store_size) OVER own_store, median(store_size) OVER ()) AS store_size,
           CAST(markdown1 IS NULL AS INTEGER) AS markdown1_missing,
           CAST(markdown2 IS NULL AS INTEGER) AS markdown2_missing,
           CAST(markdown3 IS NULL AS INTEGER) AS markdown3_missing,
           CAST(markdown4 IS NULL AS INTEGER) AS markdown4_missing,
           CAST(markdown5 IS NULL AS INTEGER) AS markdown5_missing,
           CASE store_type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 ELSE -1 END AS type_ordinal,
           CAST(year(ds) AS INTEGER) AS year,
           CAST(month(ds) AS INTEGER) AS month,
           CAST(weekofyear(ds) AS INTEGER) AS week,
           CAST(day(ds) AS INTEGER) AS day,
           CAST(quarter(ds) AS INTEGER) AS quarter,
           CAST(dayofyear(ds) AS INTEGER) AS dayofyear,
           CAST(day(ds) = 1 AS INTEGER) AS is_month_start,
           CAST(ds = last_day(ds) AS INTEGER) AS is_month_end,
           CAST(month(ds) = 12 AND day(ds) = 31 AS INTEGER) AS is_year_end,
           sin(2 * pi() * weekofyear(ds) / 52) AS week_sin,
           cos(2 * pi() * weekofyear(ds) / 52) AS week_cos,
           sin(2 * pi() * month(ds) / 12) AS month_sin,
           cos(2 * pi() * month(ds) / 12) AS month_cos,
           CAST(weekofyear(ds) BETWEEN 5 AND 7 AS INTEGER) AS is_super_bowl_window,
           CAST(weekofyear(ds) BETWEEN 35 AND 37 AS INTEGER) AS is_labor_day_window,
           CAST(weekofyear(ds) BETWEEN 46 AND 48 AS INTEGER) AS is_thanksgiving_window,
           CAST(weekofyear(ds) BETWEEN 50 AND 52 AS INTEGER) AS is_christmas_window,
           CAST(weekofyear(ds) BETWEEN 47 AND 48 AS INTEGER) AS is_black_friday_week,
           lag(weekly_sales, 1) OVER series AS lag_1,
           lag(weekly_sales, 2) OVER series AS lag_2,
           lag(weekly_sales, 3) OVER series AS lag_3,
           lag(weekly_sales, 4) OVER series AS lag_4,
           lag(weekly_sales, 8) OVER series AS lag_8,
           lag(weekly_sales, 13) OVER series AS lag_13,
           lag(weekly_sales, 26) OVER series AS lag_26,
           lag(weekly_sales, 52) OVER series AS lag_52,
           avg(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
           stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_std_4,
           avg(weekly_sales) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_mean_8,
           stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_std_8,
           avg(weekly_sales) OVER (series ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS rolling_mean_13,
           stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS rolling_std_13,
           avg(weekly_sales) OVER (series ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS rolling_mean_26,
           stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS rolling_std_26
    FROM joined
    WINDOW own_store AS (PARTITION BY store), series AS (PARTITION BY store, dept ORDER BY ds)
),
joined_requests AS (
    SELECT *
    FROM requests
    LEFT JOIN (SELECT * EXCLUDE (is_holiday) FROM covariates) USING (store, ds)
    LEFT JOIN stores USING (store)
),
earlier AS (
    SELECT r.store, r.dept, r.ds, h.weekly_sales, r.ds - h.ds AS days,
           row_number() OVER (PARTITION BY r.store, r.dept, r.ds ORDER BY h.ds DESC) AS age
    FROM requests r
    LEFT JOIN history h ON h.store = r.store AND h.dept = r.dept AND h.ds < r.ds
),
recent AS (
    SELECT store, dept, ds,
           max(weekly_sales) FILTER (days = 7) AS lag_1,
           max(weekly_sales) FILTER (days = 14) AS lag_2,
           max(weekly_sales) FILTER (days = 21) AS lag_3,
           max(weekly_sales) FILTER (days = 28) AS lag_4,
           max(weekly_sales) FILTER (days = 56) AS lag_8,
           max(weekly_sales) FILTER (days = 91) AS lag_13,
           max(weekly_sales) FILTER (days = 182) AS lag_26,
           max(weekly_sales) FILTER (days = 364) AS lag_52,
           avg(weekly_sales) FILTER (age <= 4) AS rolling_mean_4,
           stddev_samp(weekly_sales) FILTER (age <= 4) AS rolling_std_4,
           avg(weekly_sales) FILTER (age <= 8) AS rolling_mean_8,
           stddev_samp(weekly_sales) FILTER (age <= 8) AS rolling_std_8,
           avg(weekly_sales) FILTER (age <= 13) AS rolling_mean_13,
           stddev_samp(weekly_sales) FILTER (age <= 13) AS rolling_std_13,
           avg(weekly_sales) FILTER (age <= 26) AS rolling_mean_26,
           stddev_samp(weekly_sales) FILTER (age <= 26) AS rolling_std_26
    FROM earlier
    GROUP BY store, dept, ds
),
derived_requests AS (
    SELECT recent.*, is_holiday,
           coalesce(temperature, median(temperature) OVER same_date) AS temperature,
           coalesce(fuel_price, median(fuel_price) OVER same_date) AS fuel_price,
           coalesce(markdown1, 0) AS markdown1,
           coalesce(markdown2, 0) AS markdown2,
           coalesce(markdown3, 0) AS markdown3,
           coalesce(markdown4, 0) AS markdown4,
           coalesce(markdown5, 0) AS markdown5,
           coalesce(cpi, median(cpi) OVER same_date) AS cpi,
           coalesce(unemployment, median(unemployment) OVER same_date) AS unemployment,
           coalesce(store_size::DOUBLE, median(store_size) OVER same_date) AS store_size,
           CAST(markdown1 IS NULL AS INTEGER) AS markdown1_missing,
           CAST(markdown2 IS NULL AS INTEGER) AS markdown2_missing,
           CAST(markdown3 IS NULL AS INTEGER) AS markdown3_missing,
           CAST(markdown4 IS NULL AS INTEGER) AS markdown4_missing,
           CAST(markdown5 IS NULL AS INTEGER) AS markdown5_missing,
           CASE store_type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 ELSE -1 END AS type_ordinal,
           CAST(year(ds) AS INTEGER) AS year,
           CAST(month(ds) AS INTEGER) AS month,
           CAST(weekofyear(ds) AS INTEGER) AS week,
           CAST(day(ds) AS INTEGER) AS day,
           CAST(quarter(ds) AS INTEGER) AS quarter,
           CAST(dayofyear(ds) AS INTEGER) AS dayofyear,
           CAST(day(ds) = 1 AS INTEGER) AS is_month_start,
           CAST(ds = last_day(ds) AS INTEGER) AS is_month_end,
           CAST(month(ds) = 12 AND day(ds) = 31 AS INTEGER) AS is_year_end,
           sin(2 * pi() * weekofyear(ds) / 52) AS week_sin,
           cos(2 * pi() * weekofyear(ds) / 52) AS week_cos,
           sin(2 * pi() * month(ds) / 12) AS month_sin,
           cos(2 * pi() * month(ds) / 12) AS month_cos,
           CAST(weekofyear(ds) BETWEEN 5 AND 7 AS INTEGER) AS is_super_bowl_window,
           CAST(weekofyear(ds) BETWEEN 35 AND 37 AS INTEGER) AS is_labor_day_window,
           CAST(weekofyear(ds) BETWEEN 46 AND 48 AS INTEGER) AS is_thanksgiving_window,
           CAST(weekofyear(ds) BETWEEN 50 AND 52 AS INTEGER) AS is_christmas_window,
           CAST(weekofyear(ds) BETWEEN 47 AND 48 AS INTEGER) AS is_black_friday_week
    FROM joined_requests JOIN recent USING (store, dept, ds)
    WINDOW same_date AS (PARTITION BY ds)
),
both_sets AS (
    SELECT true AS trains, * EXCLUDE (weekly_sales) FROM derived
    UNION ALL BY NAME
    SELECT false AS trains, * FROM derived_requests
),
unfilled AS (
    SELECT *,
           (SELECT avg(weekly_sales) FROM history) AS global_mean,
           (SELECT median(weekly_sales) FROM history) AS global_median
    FROM both_sets
    LEFT JOIN (
        SELECT store, dept, avg(weekly_sales) AS store_dept_mean, median(weekly_sales) AS store_dept_median
        FROM history
        GROUP BY ALL
    ) USING (store, dept)
    LEFT JOIN (
        SELECT store, avg(weekly_sales) AS store_mean, median(weekly_sales) AS store_median
        FROM history
        GROUP BY ALL
    ) USING (store)
    LEFT JOIN (
        SELECT dept, avg(weekly_sales) AS dept_mean, median(weekly_sales) AS dept_median
        FROM history
        GROUP BY ALL
    ) USING (dept)
),
filled AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name,
               '^(temperature|fuel_price|cpi|unemployment|store_size|lag_.*|rolling_.*|.*_mean|.*_median)$')),
           coalesce(
               COLUMNS('^(temperature|fuel_price|cpi|unemployment|store_size|lag_.*|rolling_.*|.*_mean|.*_median)$'),
               median(if(trains, COLUMNS(
                   '^(temperature|fuel_price|cpi|unemployment|store_size|lag_.*|rolling_.*|.*_mean|.*_median)$'
               ), NULL)) OVER (),
               0
           ) AS '\0'
    FROM unfilled
)
SELECT * EXCLUDE (trains) FROM filled WHERE NOT trains
