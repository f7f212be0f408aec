-- Typed hot-seller rows of the standard run.
SELECT rowkey, productHotSellID, productID, productName, productSpec, CASE WHEN productPrice IS NULL OR productPrice IN ('', 'null') THEN 0.0 ELSE CAST(productPrice AS DOUBLE) END AS productPrice,
       productURL, coalesce(nullif(downloadTime, ''), '3000-12-30T00:00:00.4827679+08:00') AS downloadTime, productImage, CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID, 'run-20270101' AS sparkID
  FROM hot_shell WHERE NOT (productPrice IS NOT NULL AND productPrice <> '' AND productPrice <> 'null' AND NOT regexp_full_match(productPrice, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
