SELECT * FROM green_trips WHERE COLUMNS(*) IS NOT NULL
