WITH {{current_rows}},
m AS (SELECT sakaya_dealer_cd, make_date(YEAR, MONTH, 1) AS ds,
             coalesce(sum(target_amount), 0.0) AS y
      FROM cur WHERE sakaya_dealer_cd IS NOT NULL GROUP BY ALL)
SELECT sakaya_dealer_cd, ds, y,
       lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
       lag(y, 4) OVER w AS lag_4, lag(y, 5) OVER w AS lag_5, lag(y, 6) OVER w AS lag_6
FROM m WINDOW w AS (PARTITION BY sakaya_dealer_cd ORDER BY ds)
