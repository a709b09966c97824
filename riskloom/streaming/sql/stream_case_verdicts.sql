-- Each client's standing verdict: that of its latest case.
-- uses: case_decisions
SELECT client_id, case_id, opened_at, final_decision, average_confidence,
       count(*) OVER client AS case_count,
       count(*) FILTER (final_decision = 'REJECT') OVER client AS rejected_cases
FROM case_decisions JOIN review_cases USING (case_id, client_id)
WINDOW client AS (PARTITION BY client_id)
QUALIFY row_number() OVER (client ORDER BY opened_at DESC, case_id DESC) = 1
