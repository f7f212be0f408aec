-- Per run: platform IDs outside {1, 2, 3}, and required platforms without events (empty lists, never null).
SELECT sparkID,
       coalesce(list_sort(list_distinct(list(platformID) FILTER (WHERE platformID NOT IN (1, 2, 3)))), []) AS unknown,
       list_sort(list_filter([1, 2, 3], lambda p: NOT list_contains(list(platformID), p))) AS missing
  FROM run_events GROUP BY sparkID
