-- Latest finished event and whether it is at least an hour before 2027-01-01T00:00:00Z.
SELECT last_end, CASE WHEN last_end IS NULL THEN NULL ELSE last_end <= TIMESTAMP '2026-12-31 23:00:00' END AS stale
  FROM (SELECT timezone('UTC', max(eventTime) FILTER (WHERE statusValue = 1)) AS last_end FROM run_events)
