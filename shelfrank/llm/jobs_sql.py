"""Reference queries for the corpus jobs that can be expressed in plain DuckDB SQL."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, text_sha256
FROM (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW equal AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
    NULL::VARCHAR AS problem
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
