SELECT
    * EXCLUDE (source, file_year, file_month), file_year, file_month,
    count(*) FILTER (source = 'yellow') AS old_copies,
    count(*) FILTER (source = 'reissues') AS new_copies
FROM yellow_feed_rows SEMI JOIN yellow_reissues USING (file_year, file_month)
GROUP BY ALL
HAVING old_copies <> new_copies
