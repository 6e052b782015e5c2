"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normal
WINDOW equal AS (PARTITION BY text)
"""

PAGE_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *,
           min(page_id) OVER equal AS first_id,
           strlen(payload) >= 100
               AND row_number() OVER (equal ORDER BY page_id NULLS LAST) > 1 AS revisits
    FROM payloads
    WINDOW equal AS (PARTITION BY payload)
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_digest,
       IF(revisits, 'revisit', 'response') AS record_type,
       IF(revisits, first_id, NULL) AS refers_to
FROM ranked
"""

# DuckDB has no built-in CRC-32, so compute it bit by bit; 3988292384 is the reversed polynomial.
WORD_FREQUENCY_SCORES = r"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS number, * FROM documents),
checksum(number, digits, step, crc) AS (
    SELECT number, doc_id::VARCHAR, 0, 4294967295 FROM numbered
    UNION ALL
    SELECT number, digits, step + 1,
           xor(crc >> 1, (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM checksum WHERE step < 8 * length(digits)
),
tokens AS (
    SELECT number, doc_id, coalesce(xor(crc, 4294967295) % 5 = 1, false) AS held_out,
           unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM numbered LEFT JOIN (FROM checksum WHERE step = 8 * length(digits)) USING (number)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, n
"""

# Water-filling allocation: sources reach their caps in order of size / weight. For any set of
# sources assumed to be capped, the remaining word budget per unit of weight is a lower bound on
# the true level, so the level is the maximum of these ratios.
SOURCE_TARGETS = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
),
levels AS (
    SELECT (3 * sum(source_size) OVER still_open - 2 * sum(source_size) OVER ())
           / sum(weight) OVER still_open AS level
    FROM sources
    WINDOW still_open AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
       least(3e0 * source_size, weight * (SELECT max(level) FROM levels)) AS target, sizes.source
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
