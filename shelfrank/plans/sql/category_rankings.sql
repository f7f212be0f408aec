-- Top 100 eligible products per platform and category by the live policy.
WITH :ranking
SELECT platformID, standardCategory, "rank", rowkey, productID, metric FROM ranked
