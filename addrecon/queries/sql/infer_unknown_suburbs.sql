-- The commonest suburb among the neighbours of each property in an unknown one.
-- uses: current_property_lots
WITH placed AS (
    SELECT property_id, suburb_id, coalesce(upper(trim(name, ' ')) NOT IN ('', 'UNKNOWN'), false) AS known
    FROM reg_property JOIN reg_address USING (address_id) LEFT JOIN reg_suburb USING (suburb_id)
    WHERE end_date IS NULL
), planned AS (
    SELECT DISTINCT placed.*, plan_type, plan_no
    FROM placed JOIN current_property_lots USING (property_id)
    WHERE plan_type <> '' AND plan_no <> ''
), tallies AS (
    SELECT lost.property_id, near.suburb_id, count(DISTINCT near.property_id) AS votes
    FROM planned lost JOIN planned near USING (plan_type, plan_no)
    WHERE NOT lost.known AND near.known
    GROUP BY ALL
)
SELECT property_id, coalesce(sum(t.votes), 0)::BIGINT AS neighbours,
       first(t.suburb_id ORDER BY t.votes DESC, t.suburb_id) AS proposed_suburb_id,
       coalesce(max(t.votes), 0) AS votes
FROM placed LEFT JOIN tallies t USING (property_id)
WHERE NOT known
GROUP BY property_id
