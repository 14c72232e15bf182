WITH below AS (
    SELECT file_path, modified_at, octet_length(file_bytes) AS size,
           unnest(range(len(string_split(file_path, '/'))))::INTEGER AS depth
    FROM raw_files
)
SELECT coalesce(array_to_string(string_split(file_path, '/')[:depth], '/'), '') AS folder, depth,
       count(*) AS files, count(*) FILTER (size = 0) AS empty_files,
       sum(size)::BIGINT AS total_bytes, max(modified_at) AS newest_modified_at,
       first(file_path ORDER BY size DESC, file_path) AS largest_file
FROM below
WHERE depth = 0 OR folder <> ''
GROUP BY ALL
