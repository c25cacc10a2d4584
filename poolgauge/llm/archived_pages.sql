SELECT page_id, payload_bytes, payload_digest,
       if(original_id > page_id, 'revisit', 'response') AS record_type,
       nullif(original_id, page_id) AS refers_to
FROM (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN max(page_id) OVER (PARTITION BY payload_digest) END AS original_id
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    )
)
