-- Current prices of each article that at least two shops offer.
WITH :products,
newest AS (
  SELECT * FROM typed WHERE productID <> '' AND downloadTime < '3000'
  QUALIFY row_number() OVER (PARTITION BY platformID, productID ORDER BY downloadTime DESC, rowkey DESC) = 1
),
offers AS (
  -- White space is what Unicode calls so; only ASCII letters change their case.
  SELECT *, translate(regexp_replace(productName, '[\x{9}-\x{D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS article
    FROM newest WHERE productPrice > 0 AND productSpec <> '此商品已下架'
)
SELECT article, count(*) AS offers, min(productPrice) FILTER (platformID = 1) AS tm_price,
       min(productPrice) FILTER (platformID = 2) AS jd_price, min(productPrice) FILTER (platformID = 3) AS fs_price,
       first(platformID ORDER BY productPrice, platformID, rowkey) AS cheapest_platform,
       first(rowkey ORDER BY productPrice, platformID, rowkey) AS cheapest_rowkey
  FROM offers WHERE article <> '' GROUP BY article HAVING count(DISTINCT platformID) > 1
