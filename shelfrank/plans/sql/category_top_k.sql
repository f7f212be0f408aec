-- First 100 eligible JD shampoo products by index ascending.
WITH :ranking
SELECT "rank", rowkey, productID, platformID, standardCategory, "index" FROM ranked
 WHERE platformID = 2 AND standardCategory = '洗发'
