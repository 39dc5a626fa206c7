-- Labels applied per label, entity type and month, with distinct entities.
SELECT label_id, entity_type, CAST(date_trunc('month', tagged_ts) AS DATE) AS month,
       COUNT(*) AS tags, COUNT(DISTINCT entity_id) AS entities
FROM post_tags GROUP BY 1, 2, 3
