WITH {{current_rows}}
SELECT sakaya_dealer_cd, make_date(YEAR, MONTH, 1) AS ds, coalesce(sum(target_amount), 0.0) AS y,
       count(*) AS n_rows
FROM cur WHERE sakaya_dealer_cd IS NOT NULL GROUP BY ALL
