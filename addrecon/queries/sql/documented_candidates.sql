-- Properties that the wider rule takes, and whether the job selects them.
-- uses: stored_addresses, select_candidates
SELECT *
FROM (
    SELECT property_id, address_id, incomplete,
           coalesce(upper(trim(name, ' ')) IN ('', 'UNKNOWN'), true) AS unknown_suburb,
           EXISTS (FROM reg_responsibility r
                   JOIN reg_change ON to_responsibility_id = responsibility_id
                   JOIN reg_change_event USING (responsibility_change_event_id)
                   WHERE r.property_id = p.property_id AND dealing_no <> '') AS transacted,
           coalesce(create_user = 'ADAPTER', false) AS auto_created,
           property_id IN (SELECT property_id FROM select_candidates) AS selected_by_job
    FROM reg_property p JOIN stored_addresses USING (address_id) LEFT JOIN reg_suburb USING (suburb_id)
    WHERE create_date > TIMESTAMP '2023-11-01')
WHERE (incomplete OR unknown_suburb) AND (transacted OR auto_created)
