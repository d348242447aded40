WITH {{sample_rows}}
SELECT count(*) AS n_rows, 10 AS n_columns, min(DATE) AS first_date, max(DATE) AS last_date,
       count(DISTINCT CATEGORY) AS n_categories
FROM sample
