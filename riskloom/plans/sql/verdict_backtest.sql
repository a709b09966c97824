-- How often each verdict was followed by a confirmed investigation of the client.
-- uses: case_decisions
WITH followed AS (
    SELECT case_id, final_decision, bool_or(confirmed) AS outcome
    FROM case_decisions
    JOIN review_cases c USING (case_id)
    LEFT JOIN investigation_outcomes i ON i.client_id = c.client_id AND closed_on >= opened_at::DATE
    GROUP BY ALL
)
SELECT final_decision, count(*) AS case_count, count(outcome) AS followed_up,
       count(*) FILTER (outcome) AS confirmed_later, avg(outcome::INT) AS confirmed_share
FROM followed
GROUP BY final_decision
