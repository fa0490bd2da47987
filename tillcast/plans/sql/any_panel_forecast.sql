WITH shipped AS (
    SELECT s_name AS series, l_shipdate::DATE AS day, l_quantity
    FROM lineitem
    JOIN supplier ON l_suppkey = s_suppkey
    WHERE s_name IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity)
),
panels AS (
    SELECT 'daily' AS panel, INTERVAL 1 DAY AS step, 7 AS season, series, day AS ds, sum(l_quantity) AS y
    FROM shipped
    GROUP BY ALL
    UNION ALL
    SELECT 'monthly', INTERVAL 1 MONTH, 12, series, date_trunc('month', day)::DATE, sum(l_quantity)
    FROM shipped
    GROUP BY ALL
),
fold_dates AS (
    SELECT panel, ds, (3 - (row_number() OVER (PARTITION BY panel ORDER BY ds DESC) - 1) // 8)::INTEGER AS fold
    FROM (SELECT DISTINCT panel, ds FROM panels)
    QUALIFY fold >= 1
),
folds AS (
    SELECT panel, fold, min(ds) AS first_ds FROM fold_dates GROUP BY ALL
    UNION ALL
    SELECT DISTINCT panel, 0, DATE '9999-12-31' FROM panels
),
history AS (SELECT panels.*, fold FROM panels JOIN folds USING (panel) WHERE ds < first_ds),
asked AS (
    SELECT panel, series, ds, fold, y, (ds - step * season)::DATE AS earlier FROM panels JOIN fold_dates USING (panel, ds)
    UNION ALL
    SELECT panel, series, (max(ds) + step * ahead)::DATE, 0, NULL, (max(ds) + step * (ahead - season))::DATE
    FROM panels, range(1, 9) AS steps(ahead)
    GROUP BY panel, series, step, season, ahead
),
series_medians AS (SELECT panel, fold, series, median(y) AS series_median FROM history GROUP BY ALL),
panel_medians AS (SELECT panel, fold, median(y) AS panel_median FROM history GROUP BY ALL)
SELECT panel, series, ds, fold, y, greatest(coalesce(last_season, series_median, panel_median), 0) AS yhat
FROM asked
LEFT JOIN (SELECT panel, fold, series, ds AS earlier, y AS last_season FROM history) USING (panel, fold, series, earlier)
LEFT JOIN series_medians USING (panel, fold, series)
LEFT JOIN panel_medians USING (panel, fold)
