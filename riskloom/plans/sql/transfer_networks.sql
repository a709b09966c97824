-- The networks that large transfers tie together.
-- uses: transfers
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([sender, receiver]) AS client_id, unnest([receiver, sender]) AS partner
    FROM transfers
    WHERE amount > 10000
), reach (client_id, origin) AS (
    SELECT client_id, client_id FROM links
    UNION
    SELECT partner, origin FROM reach JOIN links USING (client_id) WHERE origin < partner
), members AS (
    SELECT client_id, min(origin) AS network_id FROM reach GROUP BY client_id
)
SELECT client_id, network_id, count(*) OVER network AS network_size,
       (SELECT count(*) FROM links WHERE client_id = m.client_id) AS partner_count,
       count(confirmed) OVER network AS confirmed_members
FROM members m
LEFT JOIN (SELECT DISTINCT client_id, confirmed FROM investigation_outcomes WHERE confirmed) USING (client_id)
WINDOW network AS (PARTITION BY network_id)
