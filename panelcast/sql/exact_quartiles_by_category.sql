WITH {{current_rows}},
vals AS (
  SELECT CUISINE_CAT_1, 'AVG_MONTHLY_POPULATION' AS feature, CAST(AVG_MONTHLY_POPULATION AS DOUBLE) AS v FROM cur
  UNION ALL SELECT CUISINE_CAT_1, 'RATING_SCORE', CAST(RATING_SCORE AS DOUBLE) FROM cur
  UNION ALL SELECT CUISINE_CAT_1, 'NUM_SEATS', CAST(NUM_SEATS AS DOUBLE) FROM cur
  UNION ALL SELECT CUISINE_CAT_1, 'target_amount', target_amount FROM cur
)
SELECT CUISINE_CAT_1, feature, count(*) AS n, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM vals WHERE CUISINE_CAT_1 IS NOT NULL AND v IS NOT NULL GROUP BY CUISINE_CAT_1, feature
