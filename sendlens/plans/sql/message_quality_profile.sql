-- Per export date: rows, NULL counts, receipts, unparseable counters and largest lag in days.
SELECT dispatch_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE customer_external_id IS NULL) AS null_user,
       COUNT(*) FILTER (WHERE business_id IS NULL) AS null_account,
       COUNT(*) FILTER (WHERE sendout_name IS NULL) AS null_campaign,
       COUNT(*) FILTER (WHERE dispatched_at IS NULL) AS null_time,
       COUNT(delivered) AS receipts,
       COUNT(*) FILTER (WHERE button_responses IS NOT NULL AND TRY_CAST(round(TRY_CAST(trim(button_responses) AS DOUBLE)) AS INTEGER) IS NULL) AS bad_buttons,
       COUNT(*) FILTER (WHERE link_clicks IS NOT NULL AND TRY_CAST(round(TRY_CAST(trim(link_clicks) AS DOUBLE)) AS INTEGER) IS NULL) AS bad_links,
       CAST(MAX(dispatch_date - CAST(dispatched_at AS DATE)) AS INTEGER) AS max_lag_days
FROM message_log
GROUP BY 1
