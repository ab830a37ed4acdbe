"""DuckDB reference SQL for the near-duplicate queries, using brute-force pairwise comparison."""

# Connected components: label each node with its minimum reachable ID. ``links`` must be symmetric.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT links.id, reached.other
    FROM reached JOIN links ON links.other = reached.id
    WHERE reached.other < links.id
),
components AS (SELECT id, min(other) AS lowest FROM reached GROUP BY id)
"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
          FROM split)
    WHERE next_word IS NOT NULL OR n = 1
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
{_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(lowest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""
