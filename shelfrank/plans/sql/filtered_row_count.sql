-- Row keys whose newest content:DownloadTime cell is bytewise >= 2026-12-01T00:00:00Z in epoch ms.
SELECT count(*) AS n FROM (
  SELECT rowkey, arg_max(value, ts) AS v FROM wide_cells
   WHERE family = 'content' AND qualifier = 'DownloadTime' GROUP BY rowkey)
 WHERE v >= '\x00\x00\x01\xA2\x2E\xE6\xB0\x00'::BLOB
