-- The figures of each client's latest usable bureau report.
WITH reports AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS reply,
           coalesce(json_type(reply, '$.score') IN ('BIGINT', 'UBIGINT'), false) AS usable
    FROM bureau_reports
), latest AS (
    SELECT client_id, report_id, (reply ->> '$.score')::BIGINT AS credit_score,
           len(reply ->> '$.accounts[*]')::INT AS account_count,
           coalesce(list_sum((reply ->> '$.accounts[*].balance')::BIGINT[]), 0)::BIGINT AS total_balance,
           len(list_filter((reply ->> '$.accounts[*].days_late')::BIGINT[], lambda late: late >= 90))::INT
               AS overdue_accounts,
           len(reply ->> '$.fraud_reports[*]')::INT AS fraud_report_count
    FROM reports
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY fetched_at DESC, report_id DESC) = 1
)
SELECT client_id, latest.* EXCLUDE (client_id),
       (SELECT count(*) FROM reports WHERE client_id = c.client_id AND NOT usable) AS unusable_reports
FROM kyc_clients c LEFT JOIN latest USING (client_id)
