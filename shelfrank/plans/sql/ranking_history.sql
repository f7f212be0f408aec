-- Rank of each product on every seventh day, and on the report date before.
WITH :products,
dates AS (
  SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '2026-10-16', DATE '2027-01-01', INTERVAL 7 DAY) t (d)
),
ranked AS (
  SELECT report_date, platformID, standardCategory, productID,
         row_number() OVER (PARTITION BY report_date, platformID, standardCategory ORDER BY sort_key, productID NULLS FIRST, rowkey) AS place
    FROM dates JOIN rankable ON downloadTime < CAST(report_date AS VARCHAR)
                            AND downloadTime >= CAST(CAST(report_date - INTERVAL 15 DAY AS DATE) AS VARCHAR)
),
ranks AS (
  SELECT report_date, platformID, standardCategory, productID, CAST(min(place) AS INTEGER) AS "rank"
    FROM ranked WHERE place <= 100 AND productID IS NOT NULL GROUP BY ALL
)
SELECT d.report_date, k.platformID, k.standardCategory, k.productID, now."rank", before."rank" AS previous_rank
  FROM dates d
 CROSS JOIN (SELECT DISTINCT platformID, standardCategory, productID FROM ranks) k
  LEFT JOIN ranks now ON now.report_date = d.report_date AND now.platformID = k.platformID
   AND now.standardCategory = k.standardCategory AND now.productID = k.productID
  LEFT JOIN ranks before ON before.report_date = d.report_date - INTERVAL 7 DAY AND before.platformID = k.platformID
   AND before.standardCategory = k.standardCategory AND before.productID = k.productID
 WHERE now."rank" IS NOT NULL OR before."rank" IS NOT NULL
