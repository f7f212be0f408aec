-- Sales and market share of each brand by month, shop and category.
WITH :products,
pages AS (
  SELECT *, substring(downloadTime, 1, 7) AS month FROM typed
   WHERE productPrice > 0 AND standardCategory IS NOT NULL AND productID <> '' AND downloadTime < '3000'
     AND regexp_matches(downloadTime, '^[0-9]{4}-(0[1-9]|1[0-2])')
  QUALIFY row_number() OVER (PARTITION BY month, platformID, productID ORDER BY downloadTime DESC, rowkey DESC) = 1
),
brands AS (
  SELECT month, platformID, standardCategory, coalesce(productBrand, '') AS productBrand, count(*) AS products,
         CAST(sum(monthlySales) AS BIGINT) AS units, sum(monthlySales * productPrice) AS revenue
    FROM pages GROUP BY ALL
),
shares AS (
  SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY month, platformID, standardCategory), 0) AS share,
         CAST(substring(month, 1, 4) AS INTEGER) * 12 + CAST(substring(month, 6, 2) AS INTEGER) AS number
    FROM brands
)
SELECT s.month, s.platformID, s.standardCategory, s.productBrand, s.products, s.units, s.revenue, s.share, p.share AS previous_share
  FROM shares s LEFT JOIN shares p ON p.number = s.number - 1 AND p.platformID = s.platformID
   AND p.standardCategory = s.standardCategory AND p.productBrand = s.productBrand
