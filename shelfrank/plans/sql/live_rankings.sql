-- Top 100 products of each platform and category, judged by their newest page.
WITH :products,
newest AS (
  SELECT platformID, productID, max(struct_pack(t := downloadTime, r := rowkey)).r AS rowkey
    FROM typed WHERE productID <> '' AND downloadTime < '3000' GROUP BY platformID, productID
),
ranked AS (
  SELECT platformID, standardCategory, rowkey, productID, metric,
         CAST(row_number() OVER (PARTITION BY platformID, standardCategory ORDER BY sort_key, productID, rowkey) AS INTEGER) AS "rank"
    FROM rankable JOIN newest USING (platformID, productID, rowkey)
   WHERE downloadTime >= '2026-12-17'
)
SELECT platformID, standardCategory, "rank", rowkey, productID, metric FROM ranked WHERE "rank" <= 100
