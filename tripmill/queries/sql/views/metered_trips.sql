SELECT * FROM loaded_rows WHERE service IN ('green', 'yellow')
