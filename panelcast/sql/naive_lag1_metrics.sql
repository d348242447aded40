WITH {{current_rows}},
m AS (SELECT sakaya_dealer_cd, make_date(YEAR, MONTH, 1) AS ds,
             coalesce(sum(target_amount), 0.0) AS y
      FROM cur WHERE sakaya_dealer_cd IS NOT NULL GROUP BY ALL),
p AS (SELECT sakaya_dealer_cd, y, lag(y) OVER (PARTITION BY sakaya_dealer_cd ORDER BY ds) AS pred
      FROM m QUALIFY pred IS NOT NULL),
s AS (SELECT sakaya_dealer_cd, count(*) AS n, avg(abs(y - pred)) AS mae,
             sqrt(avg((y - pred) * (y - pred))) AS rmse, sum((y - pred) * (y - pred)) AS sse,
             var_pop(y) * count(*) AS sst, count(*) FILTER (WHERE y = 0) AS zeros,
             avg(abs(CASE WHEN y <> 0 THEN (y - pred) / y END)) AS ape
      FROM p GROUP BY sakaya_dealer_cd)
SELECT sakaya_dealer_cd, n, mae, rmse,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2,
       CASE WHEN zeros = 0 THEN ape * 100 END AS mape
FROM s
