-- Per platform, the newest pending run stays submitted; older pending runs become skipped (4).
WITH status AS (
  SELECT sparkID, platformID, min(eventTime) FILTER (WHERE statusValue = 0) AS startTime,
         arg_max(statusValue, (eventTime, eventID)) AS statusValue
    FROM run_events GROUP BY sparkID, platformID
), pending AS (SELECT * FROM status WHERE statusValue = 0),
newest AS (SELECT platformID, arg_max(sparkID, (startTime, sparkID)) AS sparkID FROM pending GROUP BY platformID)
SELECT p.platformID, p.sparkID, p.sparkID = n.sparkID AS is_latest,
       CAST(CASE WHEN p.sparkID = n.sparkID THEN 0 ELSE 4 END AS INTEGER) AS new_status
  FROM pending p JOIN newest n USING (platformID)
