WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), forms AS (
    SELECT *, true AS as_written FROM located
    UNION ALL
    SELECT page_id, rtrim(split_part(split_part(host, '@', -1), ':', 1), '.'),
           if(path = '', '/', path), false
    FROM located
), winners AS (
    SELECT page_id, if(as_written, rule_host || rule_path, NULL) AS rule, verdict
    FROM forms JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY as_written DESC, length(rule_host || rule_path) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN winners USING (page_id)
