SELECT * FROM national_summary ORDER BY acs_year, avg_adversity_score
