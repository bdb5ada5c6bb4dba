SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN last_id END AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
        payload_bytes >= 1000 AND page_id < last_id AS is_revisit
    FROM pages)
