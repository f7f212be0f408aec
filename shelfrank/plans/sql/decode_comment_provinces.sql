-- Comments projected to the commenter's province.
SELECT CAST(CASE platform WHEN 'TM' THEN 1 WHEN 'JD' THEN 2 WHEN 'FS' THEN 3 END AS INTEGER) AS platformID, rowkey, productID, userProvince AS areaName FROM comment_detail
