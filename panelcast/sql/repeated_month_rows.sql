SELECT RN, YEAR, MONTH, count(*) AS n_rows,
       count(DISTINCT CASE WHEN isnan(target_amount) THEN NULL ELSE target_amount END) AS n_amounts,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM restaurant_sales WHERE MONTH BETWEEN 1 AND 12
GROUP BY RN, YEAR, MONTH HAVING count(*) >= 2
