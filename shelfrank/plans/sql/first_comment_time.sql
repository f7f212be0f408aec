-- Earliest containment-matched comment time per selected JD product.
WITH :ranking,
sel AS (SELECT * FROM ranked WHERE platformID = 2),
ids AS (
  SELECT productID, min(list_position(['洗发', '护发', '沐浴露', '牙膏', '护肤品', '日本进口零食'], standardCategory) * 1000000 + "rank") AS ordinal
    FROM sel WHERE productID IS NOT NULL AND productID <> '' GROUP BY productID
),
comments AS (
  SELECT row_number() OVER () AS rid, rowkey, id, coalesce(nullif(creationTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS creationTime
    FROM comment_detail WHERE platform = 'JD'
),
first_match AS (
  SELECT c.rid, any_value(c.rowkey) AS rowkey, arg_min(i.productID, i.ordinal) AS productID,
         any_value(c.creationTime) AS creationTime
    FROM comments c JOIN ids i ON contains(c.rowkey, i.productID)
   GROUP BY c.rid
),
all_matches AS (
  SELECT i.productID, c.rowkey, c.creationTime
    FROM comments c JOIN ids i ON contains(c.rowkey, i.productID)
),
fct AS (SELECT productID, min(creationTime) AS first_comment_time FROM first_match GROUP BY productID),
history AS (
  SELECT productID, coalesce(nullif(downloadTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS downloadTime FROM crawl_history WHERE platform = 'JD'
),
fcr AS (
  SELECT productID, min(downloadTime) AS first_crawl_time FROM history
   WHERE productID IN (SELECT productID FROM sel WHERE productID IS NOT NULL) GROUP BY productID
),
facts AS (
  SELECT rowkey, productID, userProvince AS areaName FROM comment_detail
   WHERE platform = 'JD' AND productID IN (SELECT productID FROM sel WHERE productID IS NOT NULL)
),
hist AS (
  SELECT productID, coalesce(nullif(areaName, ''), 'null') AS province, count(*) AS comments
    FROM facts GROUP BY ALL
),
summary AS (
  SELECT productID, string_agg(province || ':' || CAST(comments AS VARCHAR), ',' ORDER BY province) AS userProvince
    FROM hist GROUP BY productID
)
SELECT productID, first_comment_time FROM fct
