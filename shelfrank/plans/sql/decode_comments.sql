-- Comments with the missing-time text for absent creation times.
SELECT CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID, rowkey, id, coalesce(nullif(creationTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS creationTime FROM comment_detail
