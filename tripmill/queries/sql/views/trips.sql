SELECT * FROM loaded_rows WHERE service <> 'reissues'
