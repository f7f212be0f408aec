-- Run and platform pairs whose latest event is a submission.
SELECT sparkID, platformID FROM (
  SELECT sparkID, platformID, arg_max(statusValue, (eventTime, eventID)) AS status
    FROM run_events GROUP BY sparkID, platformID)
 WHERE status = 0
