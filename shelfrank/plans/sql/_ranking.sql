recent AS (
  SELECT * FROM product_detail WHERE downloadTime IS NULL OR downloadTime >= '2026-12-17'
),
decoded AS (
  SELECT rowkey, productID, CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID, productName, productBrand, productSpec,
         CASE WHEN productPrice IS NULL OR productPrice IN ('', 'null') THEN 0.0 ELSE CAST(productPrice AS DOUBLE) END AS productPrice,
         CASE WHEN commentCount IS NULL OR commentCount IN ('', 'null') THEN 0 ELSE CAST(commentCount AS INTEGER) END AS commentCount,
         CASE WHEN enshrineCount IS NULL OR enshrineCount IN ('', 'null') THEN 0 ELSE CAST(enshrineCount AS INTEGER) END AS enshrineCount,
         CASE WHEN weeklySales IS NULL OR weeklySales IN ('', 'null') THEN 0 ELSE CAST(weeklySales AS INTEGER) END AS weeklySales,
         CASE WHEN regexp_full_match(monthlySales, '[0-9]+') THEN coalesce(TRY_CAST(monthlySales AS INTEGER), 0) ELSE 0 END AS monthlySales,
         salesEvents, category, standardCategory, coalesce(nullif(downloadTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS downloadTime, productHotSellID,
         productArea, fitPeople, productCode, categoryPath, CASE WHEN "index" IS NULL OR "index" IN ('', 'null') THEN 0 ELSE CAST("index" AS INTEGER) END AS "index", isWorldWide, groupBuying,
         'run-20270101' AS sparkID
    FROM recent
   WHERE NOT ((productPrice IS NOT NULL AND productPrice <> '' AND productPrice <> 'null' AND NOT regexp_full_match(productPrice, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) OR (commentCount IS NOT NULL AND commentCount <> '' AND commentCount <> 'null' AND NOT (regexp_full_match(commentCount, '[+-]?[0-9]+') AND TRY_CAST(commentCount AS INTEGER) IS NOT NULL)) OR (enshrineCount IS NOT NULL AND enshrineCount <> '' AND enshrineCount <> 'null' AND NOT (regexp_full_match(enshrineCount, '[+-]?[0-9]+') AND TRY_CAST(enshrineCount AS INTEGER) IS NOT NULL))
              OR (weeklySales IS NOT NULL AND weeklySales <> '' AND weeklySales <> 'null' AND NOT (regexp_full_match(weeklySales, '[+-]?[0-9]+') AND TRY_CAST(weeklySales AS INTEGER) IS NOT NULL)) OR ("index" IS NOT NULL AND "index" <> '' AND "index" <> 'null' AND NOT (regexp_full_match("index", '[+-]?[0-9]+') AND TRY_CAST("index" AS INTEGER) IS NOT NULL)))
),
eligible AS (
  SELECT rowkey, productID, platformID, productName, productBrand, productSpec, productPrice, commentCount, enshrineCount, weeklySales, monthlySales, salesEvents, category, standardCategory, downloadTime, productHotSellID, productArea, fitPeople, productCode, categoryPath, "index", sparkID
    FROM decoded
   WHERE standardCategory IN ('洗发', '护发', '沐浴露', '牙膏', '护肤品', '日本进口零食')
     AND productPrice > 0
     AND downloadTime < '3000'
     AND productSpec IS NOT NULL AND productSpec <> '此商品已下架'
     AND (isWorldWide IS NULL OR isWorldWide <> 'true')
     AND (groupBuying IS NULL OR groupBuying <> 'true')
),
ranked AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY platformID, standardCategory
                                      ORDER BY sort_key, productID NULLS FIRST, rowkey) AS INTEGER) AS "rank"
      FROM (
        SELECT *,
               CASE WHEN platformID = 1 THEN monthlySales
                    WHEN platformID IN (2, 3) AND standardCategory = '日本进口零食' THEN commentCount
                    WHEN platformID IN (2, 3) THEN "index"
                    ELSE commentCount END AS metric,
               CASE WHEN platformID = 1 THEN -CAST(monthlySales AS BIGINT)
                    WHEN platformID IN (2, 3) AND standardCategory = '日本进口零食' THEN -CAST(commentCount AS BIGINT)
                    WHEN platformID IN (2, 3) THEN CAST("index" AS BIGINT)
                    ELSE -CAST(commentCount AS BIGINT) END AS sort_key
          FROM eligible))
   WHERE "rank" <= 100
)
