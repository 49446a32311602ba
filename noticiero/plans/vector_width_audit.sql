-- Rows and all-zero rows per embedding width (null embedding: width null).
SELECT CAST(len(embedding) AS INTEGER) AS width, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE embedding IS NOT NULL
                             AND len(list_filter(embedding, lambda x: x <> 0)) = 0) AS BIGINT) AS zero_rows
FROM chunk_vectors GROUP BY len(embedding)
