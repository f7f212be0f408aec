-- Per platform and product: first comment time and distinct comment identities (platform, rowkey).
SELECT CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID,
       productID,
       min(coalesce(nullif(creationTime, ''), '3000-12-30T00:00:00.4827679+08:00')) AS first_comment_time,
       count(DISTINCT rowkey) AS comments
  FROM comment_detail
 WHERE productID IS NOT NULL AND productID <> ''
 GROUP BY ALL
