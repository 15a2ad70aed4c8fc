SELECT 'monthly_activity' AS report, count(*) AS data_rows FROM {{monthly_activity}}
UNION ALL SELECT 'new_vs_repeat', count(*) FROM {{new_vs_repeat}}
UNION ALL SELECT 'cohort_conversion', count(*) FROM {{cohort_conversion}}
UNION ALL SELECT 'booking_rate_by_area', count(*) FROM {{booking_rate_by_area}}
UNION ALL SELECT 'booking_rate_by_channel', count(*) FROM {{booking_rate_by_channel}}
UNION ALL SELECT 'single_booking_users', count(*) FROM {{single_booking_users}}
UNION ALL SELECT 'bid_stats', count(*) FROM {{bid_stats}}
UNION ALL SELECT 'top_bids', count(*) FROM {{top_bids}}
UNION ALL SELECT 'bid_histogram', count(*) FROM {{bid_histogram}}
