WITH {{sample_rows}}
SELECT DISTINCT CATEGORY FROM sample WHERE CATEGORY IS NOT NULL
