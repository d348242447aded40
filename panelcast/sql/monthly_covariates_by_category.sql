WITH {{current_rows}}
SELECT CUISINE_CAT_1, make_date(YEAR, MONTH, 1) AS ds,
       avg(CAST(AVG_MONTHLY_POPULATION AS DOUBLE)) AS AVG_MONTHLY_POPULATION,
       avg(CAST(RATING_CNT AS DOUBLE)) AS RATING_CNT,
       avg(CAST(RATING_SCORE AS DOUBLE)) AS RATING_SCORE,
       avg(CAST(NUM_SEATS AS DOUBLE)) AS NUM_SEATS,
       avg(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE)) AS MAX_NUM_PEOPLE_FOR_RESERVATION
FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY ALL
