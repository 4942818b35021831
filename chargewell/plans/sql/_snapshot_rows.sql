snapshot_files AS (
    SELECT source_file, any_value(EVSEStatuses) AS EVSEStatuses FROM status_snapshots GROUP BY source_file
),
snapshot_blocks AS (
    SELECT source_file, unnest(EVSEStatuses) AS b FROM snapshot_files
),
snapshot_rows AS (
    SELECT b.OperatorID AS OperatorID, b.OperatorName AS OperatorName, r.EvseID AS EvseID,
           r.EVSEStatus AS EVSEStatus,
           nullif(regexp_extract(source_file, 'status_([0-9]{8}-[0-9]{6})', 1), '') AS datetime
    FROM (SELECT source_file, b, unnest(b.EVSEStatusRecord) AS r FROM snapshot_blocks
          WHERE len(b.EVSEStatusRecord) > 0)
    UNION ALL
    SELECT b.OperatorID, b.OperatorName, NULL, NULL,
           nullif(regexp_extract(source_file, 'status_([0-9]{8}-[0-9]{6})', 1), '')
    FROM snapshot_blocks
    WHERE b.EVSEStatusRecord IS NULL OR len(b.EVSEStatusRecord) = 0
)
