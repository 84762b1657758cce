SELECT file_id,
       CASE WHEN content IS NULL THEN 'lost' WHEN file_manifests.file_id IS NULL THEN 'unlisted'
            WHEN sha256(content) = output_sha256 THEN 'intact' ELSE 'changed' END AS status,
       strlen(content) - output_bytes AS size_change,
       nullif(min(csv_files.file_id) OVER (PARTITION BY content), file_id) AS duplicate_of
FROM csv_files FULL JOIN file_manifests USING (file_id)
