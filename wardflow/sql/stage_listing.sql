SELECT file_path, split_part(file_path, '/', 1) AS feed, count(*) AS lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes, max(landed_ts) AS landed_ts
FROM landed_lines GROUP BY file_path
