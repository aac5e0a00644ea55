-- A run that was overtaken and begun again ends as if it had waited for its turn.
-- uses: repeat_run
SELECT * FROM repeat_run
