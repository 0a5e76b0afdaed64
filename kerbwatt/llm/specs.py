"""DuckDB reference SQL that computes the expected results of selected corpus queries for tests."""

_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS ({_WORDS_SQL}), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM split, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS places(place)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

ADD_ONE_WORD_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM ({_WORDS_SQL})
), counts AS (
    SELECT token, count(*) AS n FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

EXACT_NEAREST_EMBEDDINGS = """
SELECT query.vec_id AS query_id, other.vec_id,
       list_dot_product(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings AS query JOIN embeddings AS other ON other.vec_id != query.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 20
"""

EXACT_DUPLICATE_GROUPS = """
WITH lowered AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY content)
"""

_ASSIGN_CLUSTERS_CTE = """nearest{step} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((points.x - centres.x) * (points.x - centres.x))::BIGINT AS distance
    FROM points JOIN centres{step} AS centres USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_CTE = """centres{next} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(floor(avg(points.x))::BIGINT, any_value(centres.x)) AS x
    FROM centres{step} AS centres
    LEFT JOIN nearest{step} USING (cluster) LEFT JOIN points USING (vec_id, axis)
    GROUP BY cluster, axis
)"""

_ITERATION_CTES = ", ".join(
    f"{_ASSIGN_CLUSTERS_CTE}, {_UPDATE_CENTROIDS_CTE}".format(step=step, next=step + 1)
    for step in range(3)
)

EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), points AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM usable QUALIFY cluster < 16
), centres0 AS MATERIALIZED (
    SELECT cluster, axis, x FROM seeds JOIN points USING (vec_id)
), {_ITERATION_CTES}, {_ASSIGN_CLUSTERS_CTE.format(step=3)}, digests AS (
    SELECT cluster, sha256(string_agg(x, ',' ORDER BY axis)) AS centroid_sha256
    FROM centres3 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest3 JOIN digests USING (cluster)
"""
