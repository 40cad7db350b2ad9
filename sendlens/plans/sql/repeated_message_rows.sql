-- Message rows identical in all eight columns that occur at least twice.
SELECT customer_external_id, business_id, sendout_name, dispatched_at, delivered, button_responses,
       link_clicks, dispatch_date, COUNT(*) AS copies
FROM message_log
GROUP BY ALL
HAVING COUNT(*) >= 2
