SELECT RN, YEAR, MONTH, loaded_at, 'bad_month' AS reason FROM restaurant_sales
WHERE MONTH IS NULL OR MONTH NOT BETWEEN 1 AND 12
UNION ALL
SELECT RN, YEAR, MONTH, loaded_at, 'no_dealer' FROM restaurant_sales WHERE sakaya_dealer_cd IS NULL
UNION ALL
SELECT RN, YEAR, MONTH, loaded_at, 'no_category' FROM restaurant_sales WHERE CUISINE_CAT_1 IS NULL
