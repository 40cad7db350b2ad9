-- The typed message log, one row per raw row.
SELECT customer_external_id AS user_id, business_id, sendout_name AS campaign,
       CAST(dispatched_at AS TIMESTAMP) AS dispatched_at, dispatch_date,
       delivered IS NOT NULL AS delivered,
       TRY_CAST(round(TRY_CAST(trim(button_responses) AS DOUBLE)) AS INTEGER) AS button_responses,
       TRY_CAST(round(TRY_CAST(trim(link_clicks) AS DOUBLE)) AS INTEGER) AS link_clicks
FROM message_log
