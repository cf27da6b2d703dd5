SELECT
    vec_id::VARCHAR AS document_id,
    CASE
        WHEN len(embedding) IS DISTINCT FROM 64 THEN 'BAD_DIMENSION'
        WHEN len([x FOR x IN embedding IF isfinite(x)]) < 64 THEN 'BAD_VALUE'
        WHEN len([x FOR x IN embedding IF x <> 0]) = 0 THEN 'BAD_VALUE'
        WHEN text IS NULL THEN 'NO_CHUNK'
        ELSE 'OK'
    END AS status,
    len(embedding)::INT AS dimension,
    if(status = 'OK', sqrt(list_sum([x::DOUBLE ** 2 FOR x IN embedding])), NULL) AS norm
FROM embeddings
LEFT JOIN documents ON doc_id = vec_id
