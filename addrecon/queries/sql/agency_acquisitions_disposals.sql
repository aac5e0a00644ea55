-- Each agency's monthly acquisitions and disposals, with a running balance.
WITH transfers AS (
    SELECT date_trunc('month', create_date)::DATE AS month, giver.agency_id AS giver, taker.agency_id AS taker
    FROM (SELECT DISTINCT * FROM reg_change)
    JOIN reg_change_event USING (responsibility_change_event_id)
    JOIN reg_responsibility giver ON giver.responsibility_id = from_responsibility_id
    JOIN reg_responsibility taker ON taker.responsibility_id = to_responsibility_id
    WHERE create_date IS NOT NULL AND dealing_no <> '' AND giver.agency_id IS DISTINCT FROM taker.agency_id
)
SELECT agency_id, month, count(*) FILTER (net = 1) AS acquisitions, count(*) FILTER (net = -1) AS disposals,
       sum(sum(net)) OVER (PARTITION BY agency_id ORDER BY month)::BIGINT AS running_net
FROM (SELECT month, taker AS agency_id, 1 AS net FROM transfers
      UNION ALL SELECT month, giver, -1 FROM transfers)
WHERE agency_id IS NOT NULL
GROUP BY agency_id, month
