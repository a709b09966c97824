-- The clients whose rule outcome differs after all updates and corrections, by scoring everyone twice.
-- uses: client_master_upsert, transaction_ledger_upsert, latest_documents, stock_client_rules
WITH clients AS (
    SELECT 'old' AS side, client_id, kyc_status FROM kyc_clients
    UNION ALL
    SELECT 'new', client_id, kyc_status FROM client_master_upsert
), ledgers AS (
    SELECT DISTINCT 'old' AS side, * FROM typed_transactions
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM transaction_ledger_upsert
), outcomes AS (
    SELECT side, client_id,
           [kyc_status IS DISTINCT FROM 'Verified',
            count(*) FILTER (status = 'Failed') > 3,
            count(*) FILTER (transaction_amount > 10000 AND DATE '2025-06-30' - transaction_date <= 7) > 5,
            verification_status = 'Failed',
            count(transaction_id) FILTER (coalesce(origin_country <> destination_country, true)) > 5,
            count(*) FILTER (risk_level = 'High' AND origin_country IS DISTINCT FROM country) > 2] AS fires
    FROM clients
    LEFT JOIN ledgers USING (side, client_id)
    LEFT JOIN latest_documents USING (client_id)
    LEFT JOIN country_ratings ON country = destination_country
    GROUP BY side, client_id, kyc_status, verification_status
), scores AS (
    SELECT side, client_id, coalesce(sum(weight) FILTER (fires[rule_no]), 0) AS score,
           coalesce(string_agg(explanation, ', ' ORDER BY rule_no) FILTER (fires[rule_no]), 'None') AS fired
    FROM outcomes, stock_client_rules
    GROUP BY side, client_id
)
SELECT client_id,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'rescored' END AS change_type,
       o.score AS old_score, o.fired AS old_rules, n.score AS new_score, n.fired AS new_rules
FROM (FROM scores WHERE side = 'old') o FULL JOIN (FROM scores WHERE side = 'new') n USING (client_id)
WHERE o.fired IS DISTINCT FROM n.fired
