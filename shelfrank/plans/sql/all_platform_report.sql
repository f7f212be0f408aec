-- Product tables of all three platforms under the standard run.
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
),
ids_all AS (
  SELECT platformID, productID, min(list_position(['洗发', '护发', '沐浴露', '牙膏', '护肤品', '日本进口零食'], standardCategory) * 1000000 + "rank") AS ordinal
    FROM ranked WHERE productID IS NOT NULL AND productID <> '' GROUP BY ALL
),
comments_all AS (
  SELECT row_number() OVER () AS rid, CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID, rowkey, coalesce(nullif(creationTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS creationTime
    FROM comment_detail WHERE platform IN ('TM', 'JD')
),
fm_all AS (
  SELECT c.rid, any_value(c.platformID) AS platformID, arg_min(i.productID, i.ordinal) AS productID,
         any_value(c.creationTime) AS creationTime
    FROM comments_all c JOIN ids_all i ON c.platformID = i.platformID AND contains(c.rowkey, i.productID)
   GROUP BY c.rid
),
fct_all AS (SELECT platformID, productID, min(creationTime) AS t FROM fm_all GROUP BY ALL),
fcr_all AS (
  SELECT h.platformID, h.productID, min(h.downloadTime) AS t
    FROM (SELECT CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID, productID, coalesce(nullif(downloadTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS downloadTime FROM crawl_history) h
   WHERE (h.platformID, h.productID) IN (SELECT platformID, productID FROM ranked)
   GROUP BY ALL
),
lt AS (
  SELECT s.platformID, s.productID,
         CASE WHEN s.platformID IN (1, 2) THEN coalesce(c.t, h.t) ELSE h.t END AS productSalesTime
    FROM (SELECT DISTINCT platformID, productID FROM ranked WHERE productID IS NOT NULL) s
    LEFT JOIN fct_all c ON s.platformID = c.platformID AND s.productID = c.productID
    LEFT JOIN fcr_all h ON s.platformID = h.platformID AND s.productID = h.productID
)
SELECT s.rowkey, s.productID, s.platformID, s.productName, s.productBrand, s.productSpec, s.productPrice,
       s.commentCount, s.enshrineCount, s.weeklySales, s.monthlySales, s.salesEvents, s.category,
       s.standardCategory, s.downloadTime, s.productHotSellID, s.productArea, s.fitPeople, s.productCode,
       s.categoryPath, s."index", s.sparkID, s."rank", lt.productSalesTime,
       CASE WHEN s.platformID = 2 THEN m.userProvince END AS userProvince
  FROM ranked s
  LEFT JOIN lt ON s.platformID = lt.platformID AND s.productID = lt.productID
  LEFT JOIN summary m ON s.platformID = 2 AND s.productID = m.productID
