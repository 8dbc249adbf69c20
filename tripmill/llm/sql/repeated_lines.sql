WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), onward AS (
    SELECT doc_id, list(trim(line, ' ')) OVER three AS texts, list(number) OVER three AS numbers
    FROM lines WHERE trim(line, ' ') NOT IN ('', chr(13))
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[size] AS last_line
    FROM (SELECT *, generate_subscripts(texts, 1) AS size FROM onward)
    WHERE size = 3 OR strlen(array_to_string(texts[:size], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY texts[:size] ORDER BY doc_id, numbers[1]) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM later
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
       rebuilt.text
FROM documents LEFT JOIN rebuilt USING (doc_id)
