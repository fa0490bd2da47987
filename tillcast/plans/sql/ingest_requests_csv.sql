-- Every data line of the delivered request files with its typed values and its status.
WITH lines AS (
    SELECT line_id, [trim(piece, ' "' || chr(13)) FOR piece IN string_split(line_text, ',')] AS f
    FROM csv_lines
    WHERE file_name = 'test.csv' AND line_no > 1 AND regexp_matches(line_text, '[^ \r]')
),
parsed AS (
    SELECT line_id,
        if(regexp_full_match(f[1], '[0-9]{1,18}'), try_cast(f[1] AS BIGINT), NULL) AS store,
        if(regexp_full_match(f[2], '[0-9]{1,18}'), try_cast(f[2] AS BIGINT), NULL) AS dept,
        if(regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[3] > '0001', try_cast(f[3] AS DATE), NULL) AS ds,
        CASE lower(f[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_holiday,
        len(f) = 4
            AND store IS NOT NULL
            AND dept IS NOT NULL
            AND ds IS NOT NULL
            AND is_holiday IS NOT NULL AS good
    FROM lines
)
SELECT line_id,
       if(line_id = min(line_id) OVER (PARTITION BY store, dept, ds), 'ok', 'duplicate') AS status,
       * EXCLUDE (line_id, good)
FROM parsed
WHERE good
UNION ALL BY NAME
SELECT line_id, 'malformed' AS status FROM parsed WHERE NOT good
