WITH valid AS (
  SELECT RN, CUISINE_CAT_1, make_date(YEAR, MONTH, 1) AS ds, loaded_at,
         CASE WHEN isnan(target_amount) THEN NULL ELSE target_amount END AS amount
  FROM restaurant_sales WHERE MONTH BETWEEN 1 AND 12
),
grid AS (
  SELECT DISTINCT ds, CAST(age AS INTEGER) AS age FROM valid, (SELECT unnest(range(1, 13)) AS age)
  WHERE ds + to_months(CAST(age + 1 AS INTEGER)) <= (SELECT max(loaded_at) FROM valid)
),
known AS (
  SELECT g.ds, g.age, v.CUISINE_CAT_1, v.amount FROM grid g JOIN valid v
    ON v.ds = g.ds AND v.loaded_at < g.ds + to_months(g.age + 1)
  QUALIFY row_number() OVER (PARTITION BY g.ds, g.age, v.RN ORDER BY v.loaded_at DESC) = 1
),
whole AS (
  SELECT g.ds, g.age, coalesce(sum(k.amount), 0) AS sales
  FROM grid g LEFT JOIN known k ON k.ds = g.ds AND k.age = g.age GROUP BY g.ds, g.age
),
shares AS (
  SELECT g.ds, g.age, sum(young.sales) / nullif(sum(old.sales), 0) AS expected_share
  FROM grid g
  LEFT JOIN (whole young JOIN whole old ON old.ds = young.ds AND old.age = 12)
    ON young.age = g.age AND young.ds + to_months(12 - g.age) <= g.ds
  GROUP BY g.ds, g.age
),
final AS (
  SELECT ds, CUISINE_CAT_1, coalesce(sum(amount), 0) AS final_sales FROM (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY ds, RN ORDER BY loaded_at DESC) = 1)
  GROUP BY ds, CUISINE_CAT_1
),
categories AS (
  SELECT ds, age, CUISINE_CAT_1, coalesce(sum(amount), 0) AS known_sales
  FROM known WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY ds, age, CUISINE_CAT_1
)
SELECT c.CUISINE_CAT_1, c.ds, c.age, CAST(c.known_sales AS DOUBLE) AS known_sales,
       s.expected_share, c.known_sales / nullif(s.expected_share, 0) AS estimated_sales,
       CAST(coalesce(f.final_sales, 0) AS DOUBLE) AS final_sales
FROM categories c JOIN shares s ON s.ds = c.ds AND s.age = c.age
LEFT JOIN final f ON f.ds = c.ds AND f.CUISINE_CAT_1 = c.CUISINE_CAT_1
