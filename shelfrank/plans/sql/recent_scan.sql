-- Raw product rows crawled since 2026-12-17 (as_of 2027-01-01 minus 15 days); null times pass.
SELECT * FROM product_detail WHERE downloadTime IS NULL OR downloadTime >= '2026-12-17'
