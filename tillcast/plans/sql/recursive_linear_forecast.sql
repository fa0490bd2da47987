-- The fixed linear rule, walked through each series' requests in date order.
WITH RECURSIVE history AS (SELECT DISTINCT * FROM sales_history),
requests AS (SELECT DISTINCT * FROM forecast_requests),
features AS (
    SELECT lag(weekly_sales, 1) OVER series AS lag_1,
           lag(weekly_sales, 2) OVER series AS lag_2,
           lag(weekly_sales, 52) OVER series AS lag_52,
           avg(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS mean_4,
           stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS std_4
    FROM history
    WINDOW series AS (PARTITION BY store, dept ORDER BY ds)
),
medians AS (
    SELECT coalesce(median(lag_1), 0) AS lag_1,
           coalesce(median(lag_2), 0) AS lag_2,
           coalesce(median(lag_52), 0) AS lag_52,
           coalesce(median(mean_4), 0) AS mean_4,
           coalesce(median(std_4), 0) AS std_4
    FROM features
),
visits AS (
    SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY ds) AS visit
    FROM (SELECT store, dept, ds, fills.* FROM (SELECT *, (SELECT medians FROM medians) AS fills FROM requests))
),
starts AS (
    SELECT store, dept, list({'d': ds, 'y': weekly_sales}) AS known FROM history GROUP BY ALL
),
walk AS (
    SELECT store, dept, 0::BIGINT AS visit, NULL::DOUBLE AS yhat, coalesce(known, []) AS known
    FROM (SELECT DISTINCT store, dept FROM requests) LEFT JOIN starts USING (store, dept)
    UNION ALL
    SELECT store, dept, visit, yhat, list_append([r FOR r IN known IF r.d <> ds], {'d': ds, 'y': yhat})
    FROM (
        SELECT store, dept, next.visit, next.ds, known,
               [r.y FOR r IN list_sort([r FOR r IN known IF r.d < next.ds])[-4:]] AS recent,
               greatest(0, 0.6 * coalesce([r.y FOR r IN known IF r.d = next.ds - 7][1], lag_1)
                   - 0.1 * coalesce([r.y FOR r IN known IF r.d = next.ds - 14][1], lag_2)
                   + 0.3 * coalesce([r.y FOR r IN known IF r.d = next.ds - 364][1], lag_52)
                   + 0.2 * coalesce(list_avg(recent), mean_4)
                   - 0.1 * coalesce(list_stddev_samp(recent), std_4)
                   - 200) AS yhat
        FROM walk JOIN visits next USING (store, dept)
        WHERE next.visit = walk.visit + 1
    )
)
SELECT store, dept, ds, yhat FROM walk JOIN visits USING (store, dept, visit)
