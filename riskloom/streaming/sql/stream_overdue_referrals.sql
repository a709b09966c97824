-- Each referral's first follow-up within 45 days, and its status on the latest day of the three tables.
WITH follow_ups AS (
    SELECT client_id, changed_at::DATE AS day FROM kyc_client_updates
    UNION SELECT client_id, closed_on FROM investigation_outcomes
), cases AS (
    SELECT case_id, client_id, opened_at::DATE AS opened_on, opened_on + 45 AS due_on FROM review_cases
), clock AS (
    SELECT max(day) AS today FROM (SELECT day FROM follow_ups UNION SELECT opened_on FROM cases)
)
SELECT c.*, min(day) AS followed_up_on,
       CASE WHEN min(day) IS NOT NULL THEN 'followed_up' WHEN due_on < today THEN 'overdue' ELSE 'open' END
           AS follow_up_status
FROM clock, cases c LEFT JOIN follow_ups f ON f.client_id = c.client_id AND day BETWEEN opened_on AND due_on
WHERE c.client_id IS NOT NULL
GROUP BY case_id, c.client_id, opened_on, due_on, today
