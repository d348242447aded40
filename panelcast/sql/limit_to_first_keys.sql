WITH {{current_rows}},
keys AS (SELECT DISTINCT CUISINE_CAT_1 AS key_value FROM cur WHERE CUISINE_CAT_1 IS NOT NULL)
SELECT key_value, CAST(row_number() OVER (ORDER BY key_value) AS INTEGER) AS rank FROM keys
QUALIFY rank <= 3
