WITH {{current_rows}},
levels AS (
  SELECT 'CITY' AS col, v FROM (SELECT DISTINCT CITY AS v FROM cur WHERE CITY IS NOT NULL)
  QUALIFY row_number() OVER (ORDER BY v) > 1
  UNION ALL
  SELECT 'CUISINE_CAT_1', v FROM (SELECT DISTINCT CUISINE_CAT_1 AS v FROM cur WHERE CUISINE_CAT_1 IS NOT NULL)
  QUALIFY row_number() OVER (ORDER BY v) > 1
)
SELECT RN, make_date(YEAR, MONTH, 1) AS DATE, levels.col || '_' || levels.v AS column_name,
       CAST(CASE WHEN levels.col = 'CITY' THEN CITY IS NOT DISTINCT FROM levels.v
                 ELSE CUISINE_CAT_1 IS NOT DISTINCT FROM levels.v END AS INTEGER) AS value
FROM cur CROSS JOIN levels
