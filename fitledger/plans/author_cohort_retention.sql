WITH active AS (
  SELECT DISTINCT author_id, CAST(date_trunc('month', post_date) AS DATE) AS month
  FROM posts WHERE state <> -20 AND unmark = 1 AND post_date IS NOT NULL
), firsts AS (SELECT author_id, min(month) AS cohort_month FROM active GROUP BY author_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size, CAST(unnest(range(datediff('month', cohort_month, (SELECT max(month) FROM active)) + 1)) AS INT) AS months_later
  FROM sizes
)
SELECT g.cohort_month, months_later, cohort_size, count(a.author_id) AS active_authors, count(a.author_id) / cohort_size AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN firsts USING (author_id)) a
  ON a.cohort_month = g.cohort_month AND datediff('month', a.cohort_month, a.month) = months_later
GROUP BY g.cohort_month, months_later, cohort_size
