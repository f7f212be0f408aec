-- Known products whose own page was never crawled or before the look-back.
WITH known AS (
  SELECT platform, productID FROM product_detail UNION SELECT platform, productID FROM hot_shell
   UNION SELECT platform, productID FROM comment_detail UNION SELECT platform, productID FROM crawl_history
),
facts AS (
  SELECT platform, productID,
         (SELECT max(downloadTime) FROM product_detail p
           WHERE p.platform = k.platform AND p.productID = k.productID AND downloadTime <> '' AND downloadTime < '3000') AS last_page,
         (SELECT max(downloadTime) FROM crawl_history h
           WHERE h.platform = k.platform AND h.productID = k.productID AND downloadTime <> '' AND downloadTime < '3000') AS last_seen,
         (SELECT count(DISTINCT rowkey) FROM comment_detail c WHERE c.platform = k.platform AND c.productID = k.productID) AS comments,
         (SELECT count(DISTINCT productHotSellID) FROM hot_shell s WHERE s.platform = k.platform AND s.productID = k.productID) AS hot_seller_groups
    FROM known k WHERE productID <> ''
)
SELECT CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID,
       productID, last_page, last_seen, comments, hot_seller_groups
  FROM facts WHERE last_page IS NULL OR last_page < '2026-12-17'
