WITH {{current_rows}},
m AS (SELECT sakaya_dealer_cd, make_date(YEAR, MONTH, 1) AS ds,
             coalesce(sum(target_amount), 0.0) AS y
      FROM cur WHERE sakaya_dealer_cd IS NOT NULL GROUP BY ALL)
SELECT sakaya_dealer_cd, ds, y,
       CAST(row_number() OVER (PARTITION BY sakaya_dealer_cd ORDER BY ds DESC) AS INTEGER) AS rank
FROM m QUALIFY rank <= 12
