-- The keys that the template's ids stand for.
WITH parsed AS (
    SELECT id, try_cast(split_part(id, '_', 1) AS BIGINT) AS store, try_cast(split_part(id, '_', 2) AS BIGINT) AS dept,
           try_cast(split_part(id, '_', 3) AS DATE) AS ds
    FROM submission_template
    WHERE regexp_full_match(id, '[0-9]{1,18}_[0-9]{1,18}_[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT id, ds IS NOT NULL AS is_valid, store, dept, ds, store || '_' || dept AS unique_id
FROM submission_template LEFT JOIN (SELECT * FROM parsed WHERE year(ds) > 0) USING (id)
