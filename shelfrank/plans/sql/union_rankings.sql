-- Union of the 18 per-platform, per-category top lists.
WITH :ranking
SELECT platformID, standardCategory, "rank", rowkey, productID FROM ranked
