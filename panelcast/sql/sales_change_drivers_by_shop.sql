WITH {{current_rows}},
r AS (
  SELECT sakaya_dealer_cd, RN, make_date(YEAR, MONTH, 1) AS ds, coalesce(target_amount, 0) AS a
  FROM cur WHERE sakaya_dealer_cd IS NOT NULL
),
pairs AS (
  SELECT coalesce(n.sakaya_dealer_cd, b.sakaya_dealer_cd) AS sakaya_dealer_cd,
         coalesce(n.ds, CAST(b.ds + INTERVAL 12 MONTH AS DATE)) AS ds, n.a AS now, b.a AS before
  FROM r n FULL JOIN r b ON n.sakaya_dealer_cd = b.sakaya_dealer_cd AND n.RN = b.RN
                        AND n.ds = b.ds + INTERVAL 12 MONTH
)
SELECT sakaya_dealer_cd, ds, sum(now) AS y, sum(before) AS y_before,
       count(*) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL) AS n_continuing,
       count(*) FILTER (WHERE before IS NULL) AS n_gained,
       count(*) FILTER (WHERE now IS NULL) AS n_lost,
       coalesce(sum(now - before), 0) AS change_continuing,
       coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS sales_gained,
       coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS sales_lost
FROM pairs GROUP BY ALL HAVING count(now) > 0 AND count(before) > 0
