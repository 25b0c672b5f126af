WITH d AS (SELECT DISTINCT * FROM promo_calendar WHERE upc IS NOT NULL AND store IS NOT NULL AND week IS NOT NULL)
SELECT upc, store, week, count(*) AS num_records,
       list_sort(list(DISTINCT feature_desc) FILTER (WHERE feature_desc IS NOT NULL)) AS feature_descs,
       list_sort(list(DISTINCT display_desc) FILTER (WHERE display_desc IS NOT NULL)) AS display_descs
FROM d
GROUP BY upc, store, week
HAVING count(*) > 1
