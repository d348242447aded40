WITH valid AS (
  SELECT RN, make_date(YEAR, MONTH, 1) AS ds, loaded_at,
         CASE WHEN isnan(target_amount) THEN NULL ELSE target_amount END AS amount
  FROM restaurant_sales WHERE MONTH BETWEEN 1 AND 12
),
grid AS (
  SELECT DISTINCT ds, age FROM valid, (SELECT unnest(range(1, 13)) AS age)
  WHERE ds + to_months(CAST(age + 1 AS INTEGER)) <= (SELECT max(loaded_at) FROM valid)
),
known AS (
  SELECT g.ds, g.age, v.RN, v.amount FROM grid g JOIN valid v
    ON v.ds = g.ds AND v.loaded_at < g.ds + to_months(CAST(g.age + 1 AS INTEGER))
  QUALIFY row_number() OVER (PARTITION BY g.ds, g.age, v.RN ORDER BY v.loaded_at DESC) = 1
),
final AS (
  SELECT ds, coalesce(sum(amount), 0) AS final_sales FROM (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY ds, RN ORDER BY loaded_at DESC) = 1) GROUP BY ds
)
SELECT g.ds, CAST(g.age AS INTEGER) AS age, count(k.RN) AS n_known,
       CAST(coalesce(sum(k.amount), 0) AS DOUBLE) AS known_sales,
       CAST(any_value(f.final_sales) AS DOUBLE) AS final_sales,
       coalesce(sum(k.amount), 0) / nullif(any_value(f.final_sales), 0) AS known_share
FROM grid g JOIN final f ON f.ds = g.ds LEFT JOIN known k ON k.ds = g.ds AND k.age = g.age
GROUP BY g.ds, g.age
