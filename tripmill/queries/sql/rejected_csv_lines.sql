SELECT line_id, file_name, line_text, reason, bad_column
FROM checked_lines
WHERE reason IS NOT NULL AND file_name LIKE '%2019-%'
