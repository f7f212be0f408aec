-- Connected groups of near-duplicate lines, each labelled by its smallest member.
WITH RECURSIVE docs AS (
  SELECT file_name, line_no,
         list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda t: t <> '') AS toks
    FROM corpus_lines
),
units AS (
  -- UTF-16 code units of every token: code points above U+FFFF become surrogate pairs.
  SELECT file_name, line_no, toks,
         list_transform(toks, lambda tok: flatten(list_transform(string_split(tok, ''), lambda ch:
             CASE WHEN unicode(ch) > 65535
                  THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                  ELSE [unicode(ch)] END))) AS us
    FROM docs
),
hashes AS (
  -- h = u1 * 128; h = (h * 1000003) xor u (mod 2^64) for every unit; h = h xor n.
  SELECT file_name, line_no, len(toks) AS n,
         list_transform(us, lambda u: xor(list_reduce(u, lambda h, x: xor((h * 1000003) % 18446744073709551616, x),
                                                      u[1]::HUGEINT * 128), len(u))) AS hs
    FROM units
),
votes AS (
  SELECT file_name, line_no, n,
         list_transform(range(64), lambda i:
             2 * coalesce(list_sum(list_transform(hs, lambda h: ((h >> i) & 1)::INTEGER)), 0) - n >= 0) AS bit_set
    FROM hashes
),
fps AS (
  SELECT file_name, line_no,
         CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS fingerprint,
         bits, CAST(set_bits AS INTEGER) AS set_bits, CAST(n AS INTEGER) AS tokens
    FROM (
      SELECT file_name, line_no, n,
             list_sum(list_transform(range(64), lambda i: CASE WHEN bit_set[i + 1] THEN (1::HUGEINT << i) ELSE 0::HUGEINT END)) AS u,
             array_to_string(list_transform(bit_set, lambda b: CASE WHEN b THEN '1' ELSE '0' END), '') AS bits,
             len(list_filter(bit_set, lambda b: b)) AS set_bits
        FROM votes)
),
pairs AS (
  SELECT a.file_name AS file_a, a.line_no AS line_a, b.file_name AS file_b, b.line_no AS line_b,
         CAST(bit_count(xor(a.fingerprint, b.fingerprint)) AS INTEGER) AS distance
    FROM fps a JOIN fps b
      ON (a.file_name < b.file_name OR (a.file_name = b.file_name AND a.line_no < b.line_no))
   WHERE a.tokens > 0 AND b.tokens > 0 AND bit_count(xor(a.fingerprint, b.fingerprint)) <= 3
),
edges AS (
  SELECT file_a AS fs, line_a AS ls, file_b AS fd, line_b AS ld FROM pairs
  UNION SELECT file_b, line_b, file_a, line_a FROM pairs
),
reach(fs, ls, fd, ld) AS (
  SELECT fs, ls, fd, ld FROM edges
  UNION
  SELECT r.fs, r.ls, e.fd, e.ld FROM reach r JOIN edges e ON r.fd = e.fs AND r.ld = e.ls
)
SELECT fs AS file_name, ls AS line_no,
       arg_min(fd, (fd, ld)) AS group_file, arg_min(ld, (fd, ld)) AS group_line
  FROM (SELECT * FROM reach UNION SELECT fs, ls, fs, ls FROM edges)
 GROUP BY fs, ls
