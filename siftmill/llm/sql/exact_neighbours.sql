WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS point
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
measured AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.point, c.point) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
       vec_id, score
FROM measured
QUALIFY rank <= 10
