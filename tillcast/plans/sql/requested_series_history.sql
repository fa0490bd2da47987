-- The history of the requested series.
WITH history AS (SELECT DISTINCT * FROM sales_history)
SELECT * FROM history SEMI JOIN forecast_requests USING (store, dept)
