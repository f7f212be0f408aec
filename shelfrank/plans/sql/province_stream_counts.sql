-- Distinct comment identities per platform, product and province (null and '' as 'null').
SELECT CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID,
       productID,
       coalesce(nullif(userProvince, ''), 'null') AS province,
       count(DISTINCT rowkey) AS comments
  FROM comment_detail
 WHERE productID IS NOT NULL AND productID <> ''
 GROUP BY ALL
