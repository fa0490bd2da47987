-- For every delivery and expected file: whether it is there, its data lines and its header.
WITH expected AS (
    SELECT bundle_id,
           unnest(['train.csv', 'test.csv', 'features.csv', 'stores.csv', 'sampleSubmission.csv']) AS file_name
    FROM (SELECT DISTINCT bundle_id FROM csv_lines)
),
files AS (
    SELECT bundle_id, file_name,
           count(*) FILTER (line_no > 1 AND regexp_matches(line_text, '[^ \r]')) AS data_lines,
           string_split(max(line_text) FILTER (line_no = 1), ',') AS headings
    FROM csv_lines
    GROUP BY bundle_id, file_name
)
SELECT bundle_id, file_name, data_lines IS NOT NULL AS present, coalesce(data_lines, 0) AS row_count,
       CAST(len(headings) AS INTEGER) AS column_count,
       array_to_string([trim(piece, ' "' || chr(13) || chr(65279)) FOR piece IN headings], ', ') AS column_names,
       count(data_lines) OVER (PARTITION BY bundle_id) = 5 AS bundle_complete
FROM expected LEFT JOIN files USING (bundle_id, file_name)
