WITH {{current_rows}},
m AS (SELECT DISTINCT sakaya_dealer_cd, make_date(YEAR, MONTH, 1) AS ds
      FROM cur WHERE sakaya_dealer_cd IS NOT NULL)
SELECT sakaya_dealer_cd, min(ds) AS first_month, max(ds) AS last_month, count(*) AS n_months,
       date_diff('month', min(ds), max(ds)) + 1 - count(*) AS n_missing
FROM m GROUP BY sakaya_dealer_cd
