WITH {{current_rows}}
SELECT CUISINE_CAT_1, make_date(YEAR, MONTH, 1) AS ds, coalesce(sum(target_amount), 0.0) AS y,
       count(*) AS n_rows
FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY ALL
