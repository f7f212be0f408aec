-- Row keys whose newest content:DownloadTime cell is bytewise >= 2026-12-01T00:00:00Z in epoch ms, with that value.
SELECT rowkey,
       CASE WHEN octet_length(v) = 8 THEN
         CAST(CAST(('0x' || hex(v)) AS UBIGINT)::HUGEINT
              - CASE WHEN CAST(('0x' || hex(v)) AS UBIGINT) >= 9223372036854775808 THEN 18446744073709551616::HUGEINT ELSE 0 END
              AS BIGINT)
       END AS DownloadTime
  FROM (SELECT rowkey, arg_max(value, ts) AS v FROM wide_cells
         WHERE family = 'content' AND qualifier = 'DownloadTime' GROUP BY rowkey)
 WHERE v >= '\x00\x00\x01\xA2\x2E\xE6\xB0\x00'::BLOB
