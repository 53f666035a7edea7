WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), hashed AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1]
                        FOR i IN range(32)], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed
