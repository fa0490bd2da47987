-- Every data line of the delivered covariate files with its typed values and its status.
WITH lines AS (
    SELECT line_id, [trim(piece, ' "' || chr(13)) FOR piece IN string_split(line_text, ',')] AS f
    FROM csv_lines
    WHERE file_name = 'features.csv' AND line_no > 1 AND regexp_matches(line_text, '[^ \r]')
),
parsed AS (
    SELECT line_id,
        if(regexp_full_match(f[1], '[0-9]{1,18}'), try_cast(f[1] AS BIGINT), NULL) AS store,
        if(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] > '0001', try_cast(f[2] AS DATE), NULL) AS ds,
        if(regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL) AS temperature,
        if(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[4] AS DOUBLE), NULL) AS fuel_price,
        if(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[5] AS DOUBLE), NULL) AS markdown1,
        if(regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[6] AS DOUBLE), NULL) AS markdown2,
        if(regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[7] AS DOUBLE), NULL) AS markdown3,
        if(regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[8] AS DOUBLE), NULL) AS markdown4,
        if(regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[9] AS DOUBLE), NULL) AS markdown5,
        if(regexp_full_match(f[10], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[10] AS DOUBLE), NULL) AS cpi,
        if(regexp_full_match(f[11], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[11] AS DOUBLE), NULL) AS unemployment,
        CASE lower(f[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_holiday,
        len(f) = 12
            AND store IS NOT NULL
            AND ds IS NOT NULL
            AND (temperature IS NOT NULL OR f[3] IN ('', 'NA', 'NaN'))
            AND (fuel_price IS NOT NULL OR f[4] IN ('', 'NA', 'NaN'))
            AND (markdown1 IS NOT NULL OR f[5] IN ('', 'NA', 'NaN'))
            AND (markdown2 IS NOT NULL OR f[6] IN ('', 'NA', 'NaN'))
            AND (markdown3 IS NOT NULL OR f[7] IN ('', 'NA', 'NaN'))
            AND (markdown4 IS NOT NULL OR f[8] IN ('', 'NA', 'NaN'))
            AND (markdown5 IS NOT NULL OR f[9] IN ('', 'NA', 'NaN'))
            AND (cpi IS NOT NULL OR f[10] IN ('', 'NA', 'NaN'))
            AND (unemployment IS NOT NULL OR f[11] IN ('', 'NA', 'NaN'))
            AND is_holiday IS NOT NULL AS good
    FROM lines
)
SELECT line_id,
       if(line_id = min(line_id) OVER (PARTITION BY store, ds), 'ok', 'duplicate') AS status,
       * EXCLUDE (line_id, good)
FROM parsed
WHERE good
UNION ALL BY NAME
SELECT line_id, 'malformed' AS status FROM parsed WHERE NOT good
