-- The lines of both deliveries, with those of replaced files left out.
SELECT row_number() OVER () AS line_id, file_name, line_text, header_line
FROM (
    SELECT * FROM feed_reissue_lines JOIN feed_reissue_files USING (file_name)
    UNION ALL BY NAME
    SELECT * FROM feed_lines JOIN feed_files USING (file_name)
    WHERE file_name NOT IN (SELECT file_name FROM feed_reissue_files)
)
