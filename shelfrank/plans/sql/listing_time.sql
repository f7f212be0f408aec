-- First-listed time per platform and selected product.
WITH :ranking,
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
SELECT platformID, productID, productSalesTime FROM lt
