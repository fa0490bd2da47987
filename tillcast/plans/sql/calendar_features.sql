-- Calendar features of every history and request date.
SELECT ds,
       CAST(row_number() OVER (ORDER BY ds) AS INTEGER) AS date_no,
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
FROM (SELECT ds FROM sales_history UNION SELECT ds FROM forecast_requests)
