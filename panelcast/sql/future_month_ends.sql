WITH {{current_rows}},
m AS (SELECT DISTINCT CUISINE_CAT_1, make_date(YEAR, MONTH, 1) AS ds FROM cur
      WHERE CUISINE_CAT_1 IS NOT NULL),
last AS (SELECT CUISINE_CAT_1, max(ds) AS last_ds FROM m GROUP BY CUISINE_CAT_1)
SELECT CUISINE_CAT_1, ds, 0 AS step FROM m
UNION ALL
SELECT CUISINE_CAT_1, CAST(last_day(last_ds + to_months(CAST(s.step - 1 AS INTEGER))) AS DATE), CAST(s.step AS INTEGER)
FROM last CROSS JOIN range(1, 13) AS s(step)
