-- Eligible products of the standard run.
WITH :ranking
SELECT rowkey, productID, platformID, productName, productBrand, productSpec, productPrice, commentCount, enshrineCount, weeklySales, monthlySales, salesEvents, category, standardCategory, downloadTime, productHotSellID, productArea, fitPeople, productCode, categoryPath, "index", sparkID FROM eligible
