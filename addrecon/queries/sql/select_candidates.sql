-- The staged candidates.
-- uses: candidates_per_run
SELECT * EXCLUDE (run) FROM candidates_per_run WHERE run = 'usual'
