WITH {{current_rows}},
described AS (
  SELECT RN, make_date(YEAR, MONTH, 1) AS ds, row(
      sakaya_cd, sakaya_dealer_cd, sakaya_dealer_nm, SAKAYA_MATCH_FLAG, RST_ADDRESS,
      PREFECTURE, CITY, DISTRICT, NEAREST_STATION_INFO, LATITUDE, LONGITUDE, MESH50MID,
      RST_CAT, CUISINE_CAT_1, CUISINE_CAT_2, CUISINE_CAT_3, DINNER_INFO, LUNCH_INFO,
      HOME_PAGE_URL, RST_URL, PHONE_NUM, BUSINESS_HOURS_INFO, NUM_SEATS,
      MAX_NUM_PEOPLE_FOR_RESERVATION, RESERVATION_POSSIBILITY_INFO, HOLIDAY_INFO,
      OPENING_DATE, CATEGORY) AS attributes
  FROM cur
),
marked AS (
  SELECT *, CASE WHEN attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY RN ORDER BY ds)
                 THEN 1 ELSE 0 END AS changed
  FROM described
),
runs AS (
  SELECT *, sum(changed) OVER (PARTITION BY RN ORDER BY ds) AS run FROM marked
),
spans AS (
  SELECT RN, min(ds) AS valid_from, max(ds) AS valid_to, count(*) AS n_months
  FROM runs GROUP BY RN, run
)
SELECT s.RN, valid_from, valid_to, n_months,
  sakaya_cd, sakaya_dealer_cd, sakaya_dealer_nm, SAKAYA_MATCH_FLAG, RST_ADDRESS,
  PREFECTURE, CITY, DISTRICT, NEAREST_STATION_INFO, LATITUDE, LONGITUDE, MESH50MID,
  RST_CAT, CUISINE_CAT_1, CUISINE_CAT_2, CUISINE_CAT_3, DINNER_INFO, LUNCH_INFO,
  HOME_PAGE_URL, RST_URL, PHONE_NUM, BUSINESS_HOURS_INFO, NUM_SEATS,
  MAX_NUM_PEOPLE_FOR_RESERVATION, RESERVATION_POSSIBILITY_INFO, HOLIDAY_INFO,
  OPENING_DATE, CATEGORY
FROM spans s JOIN cur c ON c.RN = s.RN AND make_date(c.YEAR, c.MONTH, 1) = s.valid_from
