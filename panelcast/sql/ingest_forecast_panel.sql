WITH {{current_rows}}
SELECT * FROM cur
