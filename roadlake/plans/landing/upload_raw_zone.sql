SELECT 'raw/' || replace(file_path, '\', '/') AS object_key, file_path AS source_path,
       count(*) OVER (PARTITION BY object_key) AS source_files,
       octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM raw_files
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, file_path DESC) = 1
