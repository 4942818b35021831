postal_header AS (
    SELECT string_split(line, ';') AS names FROM postal_lines WHERE line_no = 1
),
postal_tokens AS (
    SELECT line_no, regexp_extract_all(';' || line, ';("[^"]*"|[^;]*)', 1) AS tokens
    FROM postal_lines
    WHERE line_no <> 1 AND line <> ''
),
postal_directory AS (
    SELECT CASE WHEN regexp_full_match(trim(pc), '[+-]?[0-9]+') THEN TRY_CAST(trim(pc) AS INTEGER) END AS postleitzahl,
           kt AS kanton
    FROM (SELECT NULLIF(regexp_replace(t.tokens[list_position(h.names, 'postleitzahl')], '^"(.*)"$', '\1'), '') AS pc,
                 NULLIF(regexp_replace(t.tokens[list_position(h.names, 'kanton')], '^"(.*)"$', '\1'), '') AS kt
          FROM postal_tokens t, postal_header h
          WHERE len(t.tokens) <= len(h.names))
),
postal_pairs AS (
    SELECT DISTINCT postleitzahl AS postal_code, kanton AS canton_abbreviation
    FROM postal_directory
    WHERE postleitzahl IS NOT NULL AND kanton IS NOT NULL AND kanton NOT IN ('FL', 'DE', 'IT')
),
postal_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY postal_code, canton_abbreviation) AS BIGINT) AS id_postal_code,
           postal_code, canton_abbreviation
    FROM postal_pairs
)
