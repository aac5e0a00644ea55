-- The queue once all dealings have arrived.
-- uses: dealings_per_run
SELECT property_id, current_responsible_party, ptlotsecpn, address_id,
       count(DISTINCT responsibility_change_event_id) AS events,
       min(create_date) AS first_event_at, max(create_date) AS last_event_at
FROM dealings_per_run WHERE run = 'usual'
GROUP BY ALL
