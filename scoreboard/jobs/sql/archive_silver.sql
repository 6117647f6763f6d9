SELECT * FROM clean_archive
