-- The runs that the queries make: the usual one, two at other times, and one without a window.
SELECT run, as_of, as_of - to_days(window_days) AS window_start
FROM (VALUES ('usual', TIMESTAMP '2024-02-01', 90),
             ('earlier', TIMESTAMP '2024-01-18', 90),
             ('later', TIMESTAMP '2024-02-08', 90),
             ('backfill', TIMESTAMP '2024-02-01', NULL)) settings (run, as_of, window_days)
