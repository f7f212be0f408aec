-- Per run and platform: start, end, current status (latest by time, then event ID) and last error text.
SELECT sparkID, platformID,
       timezone('UTC', min(eventTime) FILTER (WHERE statusValue = 0)) AS startTime,
       timezone('UTC', max(eventTime) FILTER (WHERE statusValue <> 0)) AS endTime,
       arg_max(statusValue, (eventTime, eventID)) AS statusValue,
       lower(arg_max(statusName, (eventTime, eventID))) AS statusName,
       arg_max(mark, (eventTime, eventID)) FILTER (WHERE statusValue = 3) AS mark
  FROM run_events
 GROUP BY sparkID, platformID
