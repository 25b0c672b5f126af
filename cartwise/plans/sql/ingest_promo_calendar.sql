SELECT DISTINCT * FROM promo_calendar WHERE upc IS NOT NULL AND store IS NOT NULL AND week IS NOT NULL
