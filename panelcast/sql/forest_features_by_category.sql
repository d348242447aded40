WITH {{current_rows}},
m AS (SELECT CUISINE_CAT_1, make_date(YEAR, MONTH, 1) AS ds, coalesce(sum(target_amount), 0.0) AS y,
             avg(CAST(AVG_MONTHLY_POPULATION AS DOUBLE)) AS AVG_MONTHLY_POPULATION,
             avg(CAST(RATING_CNT AS DOUBLE)) AS RATING_CNT,
             avg(CAST(RATING_SCORE AS DOUBLE)) AS RATING_SCORE,
             avg(CAST(NUM_SEATS AS DOUBLE)) AS NUM_SEATS,
             avg(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE)) AS MAX_NUM_PEOPLE_FOR_RESERVATION
      FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY ALL),
lagged AS (SELECT *, lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3, lag(y, 4) OVER w AS lag_4, lag(y, 5) OVER w AS lag_5, lag(y, 6) OVER w AS lag_6 FROM m WINDOW w AS (PARTITION BY CUISINE_CAT_1 ORDER BY ds)),
complete AS (SELECT * FROM lagged WHERE y IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_4 IS NOT NULL AND lag_5 IS NOT NULL AND lag_6 IS NOT NULL AND AVG_MONTHLY_POPULATION IS NOT NULL AND RATING_CNT IS NOT NULL AND RATING_SCORE IS NOT NULL AND NUM_SEATS IS NOT NULL AND MAX_NUM_PEOPLE_FOR_RESERVATION IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY CUISINE_CAT_1) AS n,
                   row_number() OVER (PARTITION BY CUISINE_CAT_1 ORDER BY ds) AS r FROM complete),
split AS (SELECT *, r <= floor(n * 0.8) AS is_train FROM counted WHERE n >= 10),
folded AS (SELECT *, CASE WHEN is_train THEN ntile(5) OVER (PARTITION BY CUISINE_CAT_1, is_train ORDER BY ds) END AS fold
           FROM split),
scaled AS (SELECT *,
         avg(lag_1) FILTER (WHERE is_train) OVER k AS m_lag_1, stddev_pop(lag_1) FILTER (WHERE is_train) OVER k AS s_lag_1,
         avg(lag_2) FILTER (WHERE is_train) OVER k AS m_lag_2, stddev_pop(lag_2) FILTER (WHERE is_train) OVER k AS s_lag_2,
         avg(lag_3) FILTER (WHERE is_train) OVER k AS m_lag_3, stddev_pop(lag_3) FILTER (WHERE is_train) OVER k AS s_lag_3,
         avg(lag_4) FILTER (WHERE is_train) OVER k AS m_lag_4, stddev_pop(lag_4) FILTER (WHERE is_train) OVER k AS s_lag_4,
         avg(lag_5) FILTER (WHERE is_train) OVER k AS m_lag_5, stddev_pop(lag_5) FILTER (WHERE is_train) OVER k AS s_lag_5,
         avg(lag_6) FILTER (WHERE is_train) OVER k AS m_lag_6, stddev_pop(lag_6) FILTER (WHERE is_train) OVER k AS s_lag_6,
         avg(AVG_MONTHLY_POPULATION) FILTER (WHERE is_train) OVER k AS m_AVG_MONTHLY_POPULATION, stddev_pop(AVG_MONTHLY_POPULATION) FILTER (WHERE is_train) OVER k AS s_AVG_MONTHLY_POPULATION,
         avg(RATING_CNT) FILTER (WHERE is_train) OVER k AS m_RATING_CNT, stddev_pop(RATING_CNT) FILTER (WHERE is_train) OVER k AS s_RATING_CNT,
         avg(RATING_SCORE) FILTER (WHERE is_train) OVER k AS m_RATING_SCORE, stddev_pop(RATING_SCORE) FILTER (WHERE is_train) OVER k AS s_RATING_SCORE,
         avg(NUM_SEATS) FILTER (WHERE is_train) OVER k AS m_NUM_SEATS, stddev_pop(NUM_SEATS) FILTER (WHERE is_train) OVER k AS s_NUM_SEATS,
         avg(MAX_NUM_PEOPLE_FOR_RESERVATION) FILTER (WHERE is_train) OVER k AS m_MAX_NUM_PEOPLE_FOR_RESERVATION, stddev_pop(MAX_NUM_PEOPLE_FOR_RESERVATION) FILTER (WHERE is_train) OVER k AS s_MAX_NUM_PEOPLE_FOR_RESERVATION
  FROM folded WINDOW k AS (PARTITION BY CUISINE_CAT_1))
SELECT CUISINE_CAT_1, ds, y, lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, AVG_MONTHLY_POPULATION, RATING_CNT, RATING_SCORE, NUM_SEATS, MAX_NUM_PEOPLE_FOR_RESERVATION, is_train, CAST(fold AS INTEGER) AS fold,
       (lag_1 - m_lag_1) / CASE WHEN s_lag_1 = 0 THEN 1.0 ELSE s_lag_1 END AS z_lag_1,
       (lag_2 - m_lag_2) / CASE WHEN s_lag_2 = 0 THEN 1.0 ELSE s_lag_2 END AS z_lag_2,
       (lag_3 - m_lag_3) / CASE WHEN s_lag_3 = 0 THEN 1.0 ELSE s_lag_3 END AS z_lag_3,
       (lag_4 - m_lag_4) / CASE WHEN s_lag_4 = 0 THEN 1.0 ELSE s_lag_4 END AS z_lag_4,
       (lag_5 - m_lag_5) / CASE WHEN s_lag_5 = 0 THEN 1.0 ELSE s_lag_5 END AS z_lag_5,
       (lag_6 - m_lag_6) / CASE WHEN s_lag_6 = 0 THEN 1.0 ELSE s_lag_6 END AS z_lag_6,
       (AVG_MONTHLY_POPULATION - m_AVG_MONTHLY_POPULATION) / CASE WHEN s_AVG_MONTHLY_POPULATION = 0 THEN 1.0 ELSE s_AVG_MONTHLY_POPULATION END AS z_AVG_MONTHLY_POPULATION,
       (RATING_CNT - m_RATING_CNT) / CASE WHEN s_RATING_CNT = 0 THEN 1.0 ELSE s_RATING_CNT END AS z_RATING_CNT,
       (RATING_SCORE - m_RATING_SCORE) / CASE WHEN s_RATING_SCORE = 0 THEN 1.0 ELSE s_RATING_SCORE END AS z_RATING_SCORE,
       (NUM_SEATS - m_NUM_SEATS) / CASE WHEN s_NUM_SEATS = 0 THEN 1.0 ELSE s_NUM_SEATS END AS z_NUM_SEATS,
       (MAX_NUM_PEOPLE_FOR_RESERVATION - m_MAX_NUM_PEOPLE_FOR_RESERVATION) / CASE WHEN s_MAX_NUM_PEOPLE_FOR_RESERVATION = 0 THEN 1.0 ELSE s_MAX_NUM_PEOPLE_FOR_RESERVATION END AS z_MAX_NUM_PEOPLE_FOR_RESERVATION
FROM scaled
