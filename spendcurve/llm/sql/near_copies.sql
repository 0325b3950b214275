WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT
        row_id,
        unnest([
            coalesce(array_to_string(words[i:i + 4], ' '), '')
            FOR i IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
    FROM numbered
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles
), links AS (
    SELECT a.row_id, b.row_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_id, other FROM links
    UNION
    SELECT reached.row_id, links.other FROM reached JOIN links ON links.row_id = reached.other
), classes AS (
    SELECT reached.row_id, min(doc_id) AS class_id, count(*) AS class_size
    FROM reached JOIN numbered ON numbered.row_id = reached.other
    GROUP BY reached.row_id
), degrees AS (
    SELECT row_id, count(*) - 1 AS n_links FROM links GROUP BY row_id
)
SELECT doc_id, class_id, class_size, n_links, doc_id IS NOT DISTINCT FROM class_id AS kept
FROM numbered JOIN classes USING (row_id) JOIN degrees USING (row_id)
