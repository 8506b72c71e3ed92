WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS serial,
        id,
        is_item,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
),
ahead AS (
    SELECT
        * EXCLUDE (word),
        list(word) OVER (
            PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS next_words
    FROM (
        SELECT
            serial, id, is_item, len(words) AS n_words,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
),
runs AS (
    SELECT serial, id, is_item, place, width, array_to_string(next_words[:width], ' ') AS run
    FROM ahead JOIN widths ON width <= len(next_words)
    WHERE NOT is_item OR width = least(n_words, 10)
),
hits AS (
    SELECT serial, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc.serial, item.id::VARCHAR AS item, doc.place + unnest(range(doc.width)) AS place
        FROM runs AS doc JOIN runs AS item USING (run)
        WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY serial
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (serial)
WHERE NOT is_item
