WITH {{current_rows}},
aged AS (
  SELECT *, make_date(YEAR, MONTH, 1) AS DATE,
         CAST(year(make_date(YEAR, MONTH, 1)) - year(CAST(coalesce(
             try_strptime(OPENING_DATE, '%Y-%m-%d'), try_strptime(OPENING_DATE, '%Y/%m/%d'),
             try_strptime(OPENING_DATE, '%Y年%m月%d日')) AS DATE)) AS DOUBLE) AS age
  FROM cur
),
med AS (SELECT median(age) AS m FROM aged),
prep AS (
SELECT RN, sakaya_dealer_cd, CUISINE_CAT_1, CITY, DATE, coalesce(age, med.m) AS business_age,
       CASE WHEN starts_with(DINNER_INFO, '営業') THEN 1 ELSE 0 END AS DINNER_INFO,
       CASE WHEN starts_with(LUNCH_INFO, '営業') THEN 1 ELSE 0 END AS LUNCH_INFO,
       CASE WHEN HOME_PAGE_URL <> '' THEN 1 ELSE 0 END AS HOME_PAGE_URL,
       CASE WHEN contains(PHONE_NUM, '-') THEN 1 ELSE 0 END AS PHONE_NUM,
       CASE WHEN contains(RESERVATION_POSSIBILITY_INFO, '可') THEN 1 ELSE 0 END
         AS RESERVATION_POSSIBILITY_INFO,
       coalesce(MAX_NUM_PEOPLE_FOR_RESERVATION, NUM_SEATS) AS MAX_NUM_PEOPLE_FOR_RESERVATION,
       NUM_SEATS, AVG_MONTHLY_POPULATION, RATING_CNT, RATING_SCORE, target_amount
FROM aged CROSS JOIN med
),
rows AS (SELECT * FROM prep WHERE sakaya_dealer_cd IS NOT NULL AND target_amount IS NOT NULL),
levels AS (
  SELECT 'CITY' AS col, v FROM (SELECT DISTINCT CITY AS v FROM cur WHERE CITY IS NOT NULL)
  QUALIFY row_number() OVER (ORDER BY v) > 1
  UNION ALL
  SELECT 'CUISINE_CAT_1', v FROM (SELECT DISTINCT CUISINE_CAT_1 AS v FROM cur WHERE CUISINE_CAT_1 IS NOT NULL)
  QUALIFY row_number() OVER (ORDER BY v) > 1
),
base AS (
  SELECT sakaya_dealer_cd, 'AVG_MONTHLY_POPULATION' AS regressor, CASE WHEN isnan(CAST(AVG_MONTHLY_POPULATION AS DOUBLE)) THEN NULL ELSE CAST(AVG_MONTHLY_POPULATION AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'RATING_CNT' AS regressor, CASE WHEN isnan(CAST(RATING_CNT AS DOUBLE)) THEN NULL ELSE CAST(RATING_CNT AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'RATING_SCORE' AS regressor, CASE WHEN isnan(CAST(RATING_SCORE AS DOUBLE)) THEN NULL ELSE CAST(RATING_SCORE AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'DINNER_INFO' AS regressor, CASE WHEN isnan(CAST(DINNER_INFO AS DOUBLE)) THEN NULL ELSE CAST(DINNER_INFO AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'LUNCH_INFO' AS regressor, CASE WHEN isnan(CAST(LUNCH_INFO AS DOUBLE)) THEN NULL ELSE CAST(LUNCH_INFO AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'HOME_PAGE_URL' AS regressor, CASE WHEN isnan(CAST(HOME_PAGE_URL AS DOUBLE)) THEN NULL ELSE CAST(HOME_PAGE_URL AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'PHONE_NUM' AS regressor, CASE WHEN isnan(CAST(PHONE_NUM AS DOUBLE)) THEN NULL ELSE CAST(PHONE_NUM AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'NUM_SEATS' AS regressor, CASE WHEN isnan(CAST(NUM_SEATS AS DOUBLE)) THEN NULL ELSE CAST(NUM_SEATS AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'MAX_NUM_PEOPLE_FOR_RESERVATION' AS regressor, CASE WHEN isnan(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE)) THEN NULL ELSE CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'RESERVATION_POSSIBILITY_INFO' AS regressor, CASE WHEN isnan(CAST(RESERVATION_POSSIBILITY_INFO AS DOUBLE)) THEN NULL ELSE CAST(RESERVATION_POSSIBILITY_INFO AS DOUBLE) END AS v FROM rows
  UNION ALL SELECT sakaya_dealer_cd, 'business_age' AS regressor, CASE WHEN isnan(CAST(business_age AS DOUBLE)) THEN NULL ELSE CAST(business_age AS DOUBLE) END AS v FROM rows
),
dummies AS (
  SELECT r.sakaya_dealer_cd, l.col || '_' || l.v AS regressor,
         CAST(CASE WHEN l.col = 'CITY' THEN r.CITY IS NOT DISTINCT FROM l.v
                   ELSE r.CUISINE_CAT_1 IS NOT DISTINCT FROM l.v END AS DOUBLE) AS v
  FROM rows r CROSS JOIN levels l
),
stats AS (
  SELECT sakaya_dealer_cd, regressor, count(*) FILTER (WHERE v IS NULL) AS n_null,
         count(DISTINCT v) AS n_distinct, avg(v) AS mean
  FROM (SELECT * FROM base UNION ALL SELECT * FROM dummies) GROUP BY sakaya_dealer_cd, regressor
),
usable AS (
  SELECT *, CASE WHEN n_null > 0 THEN 'missing' WHEN n_distinct <= 1 THEN 'constant'
                 ELSE 'ok' END AS status
  FROM stats
)
SELECT sakaya_dealer_cd, regressor, mean FROM usable WHERE status = 'ok'
