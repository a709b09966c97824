-- The verdict on every case, with the tally of its votes.
-- uses: case_vote_audit
WITH tally AS (
    SELECT case_id,
           round_even(avg(round(confidence * 100)), 0) / 100 AS average_confidence,
           count_if(decision = 'APPROVE')::INT AS approve_votes,
           count_if(decision = 'REVIEW')::INT AS review_votes,
           count_if(decision = 'ESCALATE')::INT AS escalate_votes,
           count_if(decision = 'REJECT')::INT AS reject_votes
    FROM case_vote_audit
    GROUP BY case_id
)
SELECT case_id, client_id,
       CASE WHEN reject_votes > 0 THEN 'REJECT' WHEN escalate_votes >= 2 THEN 'ESCALATE'
            WHEN review_votes > 0 THEN 'REVIEW' ELSE 'APPROVE' END AS final_decision,
       tally.* EXCLUDE (case_id)
FROM review_cases JOIN tally USING (case_id)
