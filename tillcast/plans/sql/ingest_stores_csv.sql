-- Every data line of the delivered store files with its typed values and its status.
WITH lines AS (
    SELECT line_id, [trim(piece, ' "' || chr(13)) FOR piece IN string_split(line_text, ',')] AS f
    FROM csv_lines
    WHERE file_name = 'stores.csv' AND line_no > 1 AND regexp_matches(line_text, '[^ \r]')
),
parsed AS (
    SELECT line_id,
        if(regexp_full_match(f[1], '[0-9]{1,18}'), try_cast(f[1] AS BIGINT), NULL) AS store,
        if(f[2] IN ('', 'NA', 'NaN'), NULL, f[2]) AS store_type,
        if(regexp_full_match(f[3], '[0-9]{1,18}'), try_cast(f[3] AS BIGINT), NULL) AS store_size,
        len(f) = 3
            AND store IS NOT NULL
            AND (store_size IS NOT NULL OR f[3] IN ('', 'NA', 'NaN')) AS good
    FROM lines
)
SELECT line_id,
       if(line_id = min(line_id) OVER (PARTITION BY store), 'ok', 'duplicate') AS status,
       * EXCLUDE (line_id, good)
FROM parsed
WHERE good
UNION ALL BY NAME
SELECT line_id, 'malformed' AS status FROM parsed WHERE NOT good
