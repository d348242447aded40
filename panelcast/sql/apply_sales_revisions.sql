WITH {{current_rows}},
revs AS (SELECT DISTINCT ON (revision_id) * FROM sales_revisions),
cands AS (
  SELECT RN, YEAR, MONTH, sakaya_dealer_cd, target_amount, 'delivery' AS source,
         loaded_at AS as_of, CAST(NULL AS BIGINT) AS revision_id, 0 AS prio FROM cur
  UNION ALL
  SELECT RN, YEAR, MONTH, sakaya_dealer_cd,
         CASE WHEN isnan(target_amount) THEN NULL ELSE target_amount END, 'revision',
         revised_at, revision_id, 1 FROM revs
),
ranked AS (
  SELECT *, max(CASE WHEN prio = 0 THEN sakaya_dealer_cd END) OVER k AS delivered_dealer,
         max(prio = 0) OVER k AS has_delivery,
         row_number() OVER (PARTITION BY RN, YEAR, MONTH
                            ORDER BY as_of DESC, prio DESC, revision_id DESC NULLS LAST) AS r
  FROM cands WINDOW k AS (PARTITION BY RN, YEAR, MONTH)
)
SELECT RN, YEAR, MONTH,
       CASE WHEN has_delivery THEN delivered_dealer ELSE sakaya_dealer_cd END AS sakaya_dealer_cd,
       target_amount, source, as_of, revision_id
FROM ranked WHERE r = 1
