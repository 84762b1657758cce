SELECT * EXCLUDE (content) FROM source_archives
WHERE file_id NOT IN (
    SELECT file_id FROM csv_files JOIN file_manifests USING (file_id) WHERE sha256(content) = output_sha256)
