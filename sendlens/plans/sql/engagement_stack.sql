-- Users per activity band and frequency band for the standard selection, with lower bands' users.
WITH facts AS (
    SELECT CAST(date_trunc('month', m.dispatched_at) AS DATE) AS month,
           COALESCE(p.product, 'Unknown') AS product,
           m.sendout_name AS campaign,
           m.customer_external_id AS user_id,
           m.delivered IS NOT NULL AS delivered,
           CAST(TRY_CAST(round(TRY_CAST(trim(m.button_responses) AS DOUBLE)) AS INTEGER) AS BIGINT)
             + CAST(TRY_CAST(round(TRY_CAST(trim(m.link_clicks) AS DOUBLE)) AS INTEGER) AS BIGINT) AS clicks
    FROM message_log m
    LEFT JOIN account_products p ON m.business_id = p.business_id
),
days AS (
    SELECT user_phone AS user_id,
           CAST(date_trunc('month', activity_date) AS DATE) AS month,
           product,
           COUNT(DISTINCT CAST(activity_date AS DATE)) AS days
    FROM user_activity
    GROUP BY 1, 2, 3
),
per_user AS (
    SELECT f.user_id, f.month, f.product, COUNT(*) AS nudges,
           bool_or(f.delivered) AS any_delivered,
           bool_or(COALESCE(f.clicks > 0, false)) AS any_clicked
    FROM facts f
    GROUP BY 1, 2, 3
),
profile AS (
    SELECT u.*, COALESCE(d.days, 0) AS days,
           CASE WHEN COALESCE(d.days, 0) = 0 THEN '0' WHEN d.days <= 10 THEN '1-10' ELSE '>10' END AS active_bucket,
           CASE WHEN u.nudges <= 4 THEN 'low' WHEN u.nudges <= 10 THEN 'med' ELSE 'high' END AS freq_band
    FROM per_user u
    LEFT JOIN days d ON u.user_id = d.user_id AND u.month = d.month AND u.product = d.product
),
mart AS (
SELECT month, product, active_bucket, COUNT(*) AS users,
       COUNT(*) FILTER (WHERE freq_band = 'low') AS low_freq,
       COUNT(*) FILTER (WHERE freq_band = 'med') AS med_freq,
       COUNT(*) FILTER (WHERE freq_band = 'high') AS high_freq
FROM profile
GROUP BY 1, 2, 3
),
bands(ordinal, code, band) AS (
    VALUES (0, '0', 'Inactive (0 Days)'), (1, '1-10', 'Active (1-10 Days)'), (2, '>10', 'Highly Active (>10 Days)')
),
freqs(fo, freq_band) AS (VALUES (0, 'low'), (1, 'med'), (2, 'high')),
sums AS (
    SELECT active_bucket, SUM(low_freq) AS low, SUM(med_freq) AS med, SUM(high_freq) AS high
    FROM mart
    WHERE month IN (DATE '2025-02-01', DATE '2025-04-01', DATE '2025-05-01') AND product IN ('ReadAlong', 'NumberNest', 'Kids'' Corner')
    GROUP BY 1
),
cells AS (
    SELECT b.ordinal, b.band, f.fo, f.freq_band,
           CAST(COALESCE(CASE f.freq_band WHEN 'low' THEN s.low WHEN 'med' THEN s.med ELSE s.high END, 0) AS BIGINT) AS users
    FROM bands b CROSS JOIN freqs f LEFT JOIN sums s ON s.active_bucket = b.code
)
SELECT band, freq_band, users,
       CAST(COALESCE(SUM(users) OVER (PARTITION BY ordinal ORDER BY fo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS users_below
FROM cells
ORDER BY ordinal, fo
