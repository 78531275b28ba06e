SELECT doc_id, first(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, coalesce(text, '') AS original, regexp_replace(original, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW preferred AS (PARTITION BY content ORDER BY length(original) DESC, doc_id NULLS LAST)
