-- Every match of a run without a window, with its outcome.
-- uses: outcomes_per_run
SELECT property_id, current_responsible_party, xref_propid, xref_sppropid, objectid, address_id,
       outcome
FROM outcomes_per_run WHERE run = 'backfill'
