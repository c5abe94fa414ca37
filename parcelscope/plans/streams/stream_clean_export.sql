SELECT * FROM clean_export
