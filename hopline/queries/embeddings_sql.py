"""DuckDB SQL for exact cosine similarity search."""

SIMILAR_NODES = """
WITH vectors AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
          AND len([x FOR x IN embedding IF x <> 0]) > 0),
    scored AS (
        SELECT o.vec_id, q.vec_id AS query_id, list_cosine_similarity(o.v, q.v) AS similarity
        FROM vectors o JOIN (FROM vectors ORDER BY vec_id LIMIT 1) q ON o.vec_id <> q.vec_id)
SELECT vec_id, query_id, row_number() OVER (ORDER BY similarity DESC, vec_id)::INT AS rank_no, similarity
FROM scored QUALIFY rank_no <= 10"""
