WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
products AS (
    SELECT asked.vec_id AS query_id, held.vec_id, sum(asked.weight * held.weight)::BIGINT AS score
    FROM components AS asked
    JOIN components AS held USING (dimension)
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id <> held.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
