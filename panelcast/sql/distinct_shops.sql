WITH {{current_rows}}
SELECT sakaya_dealer_cd, count(*) AS n_rows, min(make_date(YEAR, MONTH, 1)) AS first_ds,
       max(make_date(YEAR, MONTH, 1)) AS last_ds
FROM cur WHERE sakaya_dealer_cd IS NOT NULL GROUP BY sakaya_dealer_cd
