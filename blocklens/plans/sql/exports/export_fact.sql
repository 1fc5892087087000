SELECT * FROM scored_fact
