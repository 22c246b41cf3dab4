"""All-pairs DuckDB SQL reference implementations of the two near-duplicate queries. Ids must be unique."""

_CONNECTED_COMPONENTS_SQL = """
    reach(id, other) AS (
        SELECT id, id FROM items
        UNION
        SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    ),
    classes AS (
        SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
        FROM reach GROUP BY id
    )
"""

NEAR_DUPLICATE_CLASSES = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT id, array_to_string(words[place : place + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM words WHERE len(words) > 0)
    ),
    items AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
    sized AS (SELECT * FROM shingles JOIN items USING (id)),
    links AS (
        SELECT a.id, b.id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id != b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM items JOIN classes USING (id)
"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM items
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])
    ),
    links AS (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
        WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
    ),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""
