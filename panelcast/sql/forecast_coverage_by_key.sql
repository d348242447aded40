WITH {{current_rows}},
r AS (
  SELECT 'category' AS key_type, CUISINE_CAT_1 AS key_value, * FROM cur
  UNION ALL SELECT 'shop', CAST(sakaya_dealer_cd AS VARCHAR), * FROM cur
),
monthly AS (
  SELECT key_type, key_value, YEAR, MONTH, coalesce(sum(target_amount), 0) AS y,
         count(target_amount) AS known,
         count(AVG_MONTHLY_POPULATION) > 0 AND count(RATING_CNT) > 0 AND count(RATING_SCORE) > 0
           AND count(NUM_SEATS) > 0 AND count(MAX_NUM_PEOPLE_FOR_RESERVATION) > 0 AS covered
  FROM r WHERE key_value IS NOT NULL GROUP BY key_type, key_value, YEAR, MONTH
),
lagged AS (
  SELECT *, row_number() OVER (PARTITION BY key_type, key_value ORDER BY YEAR, MONTH) > 6 AS late
  FROM monthly
),
counts AS (
  SELECT key_type, key_value, count(*) AS n_months,
         count(*) FILTER (WHERE late AND covered) AS n_complete, sum(y) AS sales,
         count(*) FILTER (WHERE key_type = 'category' OR known > 0) AS usable
  FROM lagged GROUP BY key_type, key_value
)
SELECT key_type, key_value, n_months, n_complete, sales,
       CASE WHEN n_complete >= 10 THEN 'ok' WHEN n_months < 16 THEN 'too_short'
            ELSE 'missing_covariates' END AS forest_status,
       CASE WHEN usable >= 2 THEN 'ok' ELSE 'too_short' END AS trend_status
FROM counts
