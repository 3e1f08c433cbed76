-- The size of each text as a shard counts it, and its checksum.
SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size, crc32(coalesce(text, '')) AS text_crc32
FROM documents
