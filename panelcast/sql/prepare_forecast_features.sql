WITH {{current_rows}},
aged AS (
  SELECT *, make_date(YEAR, MONTH, 1) AS DATE,
         CAST(year(make_date(YEAR, MONTH, 1)) - year(CAST(coalesce(
             try_strptime(OPENING_DATE, '%Y-%m-%d'), try_strptime(OPENING_DATE, '%Y/%m/%d'),
             try_strptime(OPENING_DATE, '%Y年%m月%d日')) AS DATE)) AS DOUBLE) AS age
  FROM cur
),
med AS (SELECT median(age) AS m FROM aged)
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
