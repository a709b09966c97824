-- The branches' CSV lines as typed transactions, or with the reason for rejecting them.
WITH lines AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') || ',' AS record,
           regexp_full_match(record, '(("([^"]|"")*"|[^",]*),){8}') AS well_formed,
           list_transform(
               regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM transaction_file_lines
    WHERE line_no <> 1 AND record <> ','
), judged AS (
    SELECT line_id, file_name,
           list_transform(
               fields, lambda field: CASE WHEN regexp_full_match(field, '[0-9]+') THEN TRY_CAST(field AS BIGINT) END
           ) AS ids,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN ids[1] IS NULL OR (fields[2] IS NOT NULL AND ids[2] IS NULL) THEN 'bad_id'
           END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN fields END AS f
    FROM lines
)
SELECT line_id, file_name, f[1]::BIGINT AS transaction_id, f[2]::BIGINT AS client_id,
       CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(f[3] AS DOUBLE))
            THEN TRY_CAST(f[3] AS DOUBLE) END AS transaction_amount,
       CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(f[4] AS DATE) END AS transaction_date,
       f[5] AS transaction_type, f[6] AS status, f[7] AS origin_country, f[8] AS destination_country, reject_reason
FROM judged
