typed AS (
  SELECT rowkey, productID, CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID,
         productName, productBrand, productSpec, standardCategory, isWorldWide, groupBuying,
         CASE WHEN coalesce(productPrice, '') IN ('', 'null') THEN 0.0 ELSE TRY_CAST(productPrice AS DOUBLE) END AS productPrice,
         CASE WHEN coalesce(commentCount, '') IN ('', 'null') THEN 0 ELSE TRY_CAST(commentCount AS INTEGER) END AS commentCount,
         CASE WHEN coalesce("index", '') IN ('', 'null') THEN 0 ELSE TRY_CAST("index" AS INTEGER) END AS "index",
         CASE WHEN regexp_full_match(monthlySales, '[0-9]+') THEN coalesce(TRY_CAST(monthlySales AS INTEGER), 0) ELSE 0 END AS monthlySales,
         coalesce(nullif(downloadTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS downloadTime
    FROM product_detail p
   WHERE (coalesce(productPrice, '') IN ('', 'null') OR regexp_full_match(productPrice, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
     AND NOT EXISTS (SELECT 1 FROM (VALUES (p.commentCount), (p.enshrineCount), (p.weeklySales), (p."index")) f (field)
                      WHERE coalesce(field, '') NOT IN ('', 'null')
                        AND NOT (regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INTEGER) IS NOT NULL))
),
rankable AS (
  SELECT *, CASE WHEN platformID = 1 THEN monthlySales
                 WHEN standardCategory = '日本进口零食' THEN commentCount ELSE "index" END AS metric,
         CASE WHEN platformID = 1 THEN -CAST(monthlySales AS BIGINT)
              WHEN standardCategory = '日本进口零食' THEN -CAST(commentCount AS BIGINT) ELSE CAST("index" AS BIGINT) END AS sort_key
    FROM typed
   WHERE standardCategory IN ('洗发', '护发', '沐浴露', '牙膏', '护肤品', '日本进口零食')
     AND productPrice > 0 AND downloadTime < '3000' AND productSpec <> '此商品已下架'
     AND coalesce(isWorldWide, '') <> 'true' AND coalesce(groupBuying, '') <> 'true'
)
