"""Brute-force DuckDB reference queries that define the expected results of the exact searches."""

NEAREST_VECTORS = """
    WITH components AS (
        SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::double)::bigint AS x
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scores AS (
        SELECT asked.vec_id AS query_id, other.vec_id, sum(asked.x * other.x)::bigint AS score
        FROM components AS asked JOIN components AS other USING (place)
        WHERE asked.vec_id % 50 = 0 AND asked.vec_id != other.vec_id
        GROUP BY ALL
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
        FROM worded
        WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
    links AS (
        SELECT one.doc_id AS one, other.doc_id AS other
        FROM sized AS one JOIN sized AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
        HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON target = one
    )
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
           min(target) AS component_id
    FROM reached
    GROUP BY doc_id
"""
