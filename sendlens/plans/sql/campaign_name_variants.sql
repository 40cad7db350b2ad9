-- Campaign names equal after trimming spaces and lower-casing, spelled two or more ways.
WITH n AS (
    SELECT sendout_name, COUNT(*) AS c FROM message_log WHERE sendout_name IS NOT NULL GROUP BY 1
)
SELECT lower(trim(sendout_name)) AS norm_name, list_sort(list(sendout_name)) AS names,
       COUNT(*) AS spellings, SUM(c) AS messages
FROM n
GROUP BY 1
HAVING COUNT(*) >= 2
