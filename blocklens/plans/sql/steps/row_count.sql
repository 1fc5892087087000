SELECT count(*) AS total_rows FROM scored_fact
