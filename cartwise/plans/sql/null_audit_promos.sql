SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE upc IS NULL) AS upc_nulls,
       count(*) FILTER (WHERE store IS NULL) AS store_nulls,
       count(*) FILTER (WHERE week IS NULL) AS week_nulls,
       count(*) FILTER (WHERE feature_desc IS NULL) AS feature_desc_nulls,
       count(*) FILTER (WHERE display_desc IS NULL) AS display_desc_nulls,
       count(*) FILTER (WHERE geography IS NULL) AS geography_nulls
FROM promo_calendar
