-- Every distinct raw counter text with its lenient integer value and row count.
SELECT 'button_responses' AS counter, button_responses AS raw, TRY_CAST(round(TRY_CAST(trim(button_responses) AS DOUBLE)) AS INTEGER) AS parsed, COUNT(*) AS rows
FROM message_log GROUP BY 1, 2
UNION ALL
SELECT 'link_clicks' AS counter, link_clicks AS raw, TRY_CAST(round(TRY_CAST(trim(link_clicks) AS DOUBLE)) AS INTEGER) AS parsed, COUNT(*) AS rows
FROM message_log GROUP BY 1, 2
