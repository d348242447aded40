WITH {{current_rows}},
corrs AS (
SELECT CUISINE_CAT_1, 'AVG_MONTHLY_POPULATION' AS feature, abs(CASE WHEN regr_count(CAST(AVG_MONTHLY_POPULATION AS DOUBLE), target_amount) >= 2 AND regr_sxx(CAST(AVG_MONTHLY_POPULATION AS DOUBLE), target_amount) * regr_syy(CAST(AVG_MONTHLY_POPULATION AS DOUBLE), target_amount) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(AVG_MONTHLY_POPULATION AS DOUBLE), target_amount) / sqrt(regr_sxx(CAST(AVG_MONTHLY_POPULATION AS DOUBLE), target_amount) * regr_syy(CAST(AVG_MONTHLY_POPULATION AS DOUBLE), target_amount)))) END) AS abs_corr FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY CUISINE_CAT_1
UNION ALL
SELECT CUISINE_CAT_1, 'RATING_CNT' AS feature, abs(CASE WHEN regr_count(CAST(RATING_CNT AS DOUBLE), target_amount) >= 2 AND regr_sxx(CAST(RATING_CNT AS DOUBLE), target_amount) * regr_syy(CAST(RATING_CNT AS DOUBLE), target_amount) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(RATING_CNT AS DOUBLE), target_amount) / sqrt(regr_sxx(CAST(RATING_CNT AS DOUBLE), target_amount) * regr_syy(CAST(RATING_CNT AS DOUBLE), target_amount)))) END) AS abs_corr FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY CUISINE_CAT_1
UNION ALL
SELECT CUISINE_CAT_1, 'RATING_SCORE' AS feature, abs(CASE WHEN regr_count(CAST(RATING_SCORE AS DOUBLE), target_amount) >= 2 AND regr_sxx(CAST(RATING_SCORE AS DOUBLE), target_amount) * regr_syy(CAST(RATING_SCORE AS DOUBLE), target_amount) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(RATING_SCORE AS DOUBLE), target_amount) / sqrt(regr_sxx(CAST(RATING_SCORE AS DOUBLE), target_amount) * regr_syy(CAST(RATING_SCORE AS DOUBLE), target_amount)))) END) AS abs_corr FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY CUISINE_CAT_1
UNION ALL
SELECT CUISINE_CAT_1, 'NUM_SEATS' AS feature, abs(CASE WHEN regr_count(CAST(NUM_SEATS AS DOUBLE), target_amount) >= 2 AND regr_sxx(CAST(NUM_SEATS AS DOUBLE), target_amount) * regr_syy(CAST(NUM_SEATS AS DOUBLE), target_amount) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(NUM_SEATS AS DOUBLE), target_amount) / sqrt(regr_sxx(CAST(NUM_SEATS AS DOUBLE), target_amount) * regr_syy(CAST(NUM_SEATS AS DOUBLE), target_amount)))) END) AS abs_corr FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY CUISINE_CAT_1
UNION ALL
SELECT CUISINE_CAT_1, 'MAX_NUM_PEOPLE_FOR_RESERVATION' AS feature, abs(CASE WHEN regr_count(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE), target_amount) >= 2 AND regr_sxx(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE), target_amount) * regr_syy(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE), target_amount) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE), target_amount) / sqrt(regr_sxx(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE), target_amount) * regr_syy(CAST(MAX_NUM_PEOPLE_FOR_RESERVATION AS DOUBLE), target_amount)))) END) AS abs_corr FROM cur WHERE CUISINE_CAT_1 IS NOT NULL GROUP BY CUISINE_CAT_1
)
SELECT CUISINE_CAT_1, feature, abs_corr, CAST(row_number() OVER (PARTITION BY CUISINE_CAT_1 ORDER BY round(abs_corr, 12) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM corrs
