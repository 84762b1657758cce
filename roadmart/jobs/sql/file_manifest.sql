SELECT * EXCLUDE (content), octet_length(content) AS bytes, sha256(content) AS sha256 FROM source_archives
