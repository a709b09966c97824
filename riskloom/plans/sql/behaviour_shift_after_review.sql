-- Each case's client activity in the 30 days before and after its opening.
-- uses: settled_transactions
WITH paired AS (
    SELECT case_id, client_id, opened_at::DATE AS opened_on, transaction_amount AS amount,
           transaction_date - opened_at::DATE AS days_after
    FROM review_cases LEFT JOIN settled_transactions USING (client_id)
    WHERE client_id IS NOT NULL
)
SELECT case_id, client_id, opened_on,
       count(*) FILTER (days_after BETWEEN -30 AND -1) AS count_before,
       coalesce(sum(amount) FILTER (days_after BETWEEN -30 AND -1), 0) AS amount_before,
       count(*) FILTER (days_after BETWEEN 1 AND 30) AS count_after,
       coalesce(sum(amount) FILTER (days_after BETWEEN 1 AND 30), 0) AS amount_after,
       CASE WHEN opened_on > DATE '2025-05-31' THEN 'too_early'
            WHEN count_before >= 5 AND count_before >= 3 * count_after THEN 'dropped'
            WHEN count_after >= 5 AND count_after >= 3 * count_before THEN 'surged'
            ELSE 'steady' END AS shift
FROM paired
GROUP BY case_id, client_id, opened_on
