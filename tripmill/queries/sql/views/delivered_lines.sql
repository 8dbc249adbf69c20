SELECT * FROM feed_lines JOIN feed_files USING (file_name)
