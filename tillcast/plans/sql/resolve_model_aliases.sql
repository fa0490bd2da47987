-- The version that every model name and alias points to.
WITH versions AS (
    SELECT *,
           (row_number() OVER (PARTITION BY artifact_name ORDER BY logged_at, artifact_id) - 1)::INTEGER AS version,
           if(json_valid(metadata_json), metadata_json, NULL) AS metadata
    FROM model_artifacts
),
given AS (SELECT *, unnest(if(len(aliases) > 0, aliases, ['latest'])) AS alias FROM versions)
SELECT artifact_name, alias, version, artifact_id,
       if(json_type(metadata, '$.architecture') = 'VARCHAR', metadata ->> '$.architecture', NULL) AS architecture,
       if(
           json_type(metadata, '$.val_wmae') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
           try_cast(metadata ->> '$.val_wmae' AS DOUBLE),
           NULL
       ) AS val_wmae
FROM given
WHERE alias IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artifact_name, alias ORDER BY version DESC) = 1
