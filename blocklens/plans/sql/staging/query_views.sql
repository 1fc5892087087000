SELECT * FROM national_summary
