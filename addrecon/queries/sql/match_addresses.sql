-- Every match of a candidate to a principal record.
-- uses: matches_per_run
SELECT * EXCLUDE (run) FROM matches_per_run WHERE run = 'usual'
