-- Periods of unchanged price of each product, in order of its crawls.
WITH :products,
crawls AS (
  SELECT *, row_number() OVER (PARTITION BY platformID, productID ORDER BY downloadTime, rowkey)
          - row_number() OVER (PARTITION BY platformID, productID, productPrice ORDER BY downloadTime, rowkey) AS stretch
    FROM typed
   WHERE productID <> '' AND productPrice > 0 AND downloadTime < '3000'
),
periods AS (
  SELECT platformID, productID, productPrice, min(downloadTime) AS first_seen, max(downloadTime) AS last_seen,
         min(struct_pack(t := downloadTime, r := rowkey)) AS begins, count(*) AS crawls
    FROM crawls GROUP BY platformID, productID, productPrice, stretch
)
SELECT platformID, productID, CAST(row_number() OVER w AS INTEGER) AS period, productPrice,
       lag(productPrice) OVER w AS previous_price, first_seen, last_seen, crawls
  FROM periods WINDOW w AS (PARTITION BY platformID, productID ORDER BY begins)
