"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE length = 13
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS length,
           unnest(list_transform(range(greatest(len(words) - 9, 1)),
                  lambda place: array_to_string(words[place + 1:place + 10], ' '))) AS passage
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, length, unnest(range(len(words) - length + 1)) AS place,
           unnest(list_transform(range(len(words) - length + 1),
                  lambda place: array_to_string(words[place + 1:place + length], ' '))) AS passage
    FROM split, (SELECT DISTINCT length FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(place, place + length)) AS place
    FROM document_windows JOIN item_windows USING (length, passage)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""

IMPORTANCE_RANKS = r"""
WITH texts AS (
    SELECT true AS is_target, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_target, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), neighbours AS (
    SELECT is_target, id, unnest(words) AS word, unnest(words[2:]) AS next FROM split
), features AS (
    SELECT is_target, id, word AS feature FROM neighbours
    UNION ALL
    SELECT is_target, id, word || ' ' || next FROM neighbours WHERE next IS NOT NULL
), hashed AS (
    -- CRC-32 bit by bit, with its reflected polynomial.
    SELECT feature, xor(4294967295, list_reduce(
        [4294967295] || [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(feature), '..')],
        lambda state, byte: list_reduce(
            [xor(state, byte), 0, 0, 0, 0, 0, 0, 0, 0],
            lambda bits, unused: xor(bits >> 1, (bits & 1) * 3988292384))
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features)
), totals AS (
    SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t, count(*) FILTER (NOT is_target)::DOUBLE AS s
    FROM features JOIN hashed USING (feature) GROUP BY bucket
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM totals
), weighed AS (
    SELECT id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM features JOIN hashed USING (feature) JOIN gains USING (bucket) WHERE NOT is_target GROUP BY id
), scored AS (
    SELECT id AS doc_id, coalesce(n_features, 0) AS n_features, coalesce(weighed.weight, 0) AS weight,
        coalesce(weighed.weight, 0) + floor(
            -1000 * ln(-ln((('0x' || sha256('7:' || id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296))
        )::BIGINT AS score,
        len(words) >= 20 AS eligible
    FROM split LEFT JOIN weighed USING (id) WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
        25 * count(*) OVER (PARTITION BY eligible) // 100 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= drawn THEN place END AS rank
FROM placed
"""
