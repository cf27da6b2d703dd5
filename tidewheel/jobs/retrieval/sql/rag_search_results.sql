WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64
        AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
ranked AS (
    SELECT q.vec_id, c.vec_id AS doc_id, list_cosine_similarity(q.v, c.v) AS score
    FROM usable AS q
    JOIN usable AS c ON c.vec_id <> q.vec_id
    WHERE c.vec_id IN (SELECT doc_id FROM documents)
    QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY round(score, 9) DESC, c.vec_id) <= 3
),
found AS (
    SELECT
        vec_id,
        list({id: doc_id::VARCHAR, text: text, score: score} ORDER BY round(score, 9) DESC, doc_id) AS h
    FROM ranked
    JOIN documents USING (doc_id)
    GROUP BY vec_id
)
SELECT
    vec_id::VARCHAR AS query_id,
    h[1].id AS document_id_1, h[1].text AS chunk_1, h[1].score AS score_1,
    h[2].id AS document_id_2, h[2].text AS chunk_2, h[2].score AS score_2,
    h[3].id AS document_id_3, h[3].text AS chunk_3, h[3].score AS score_3
FROM usable
LEFT JOIN found USING (vec_id)
