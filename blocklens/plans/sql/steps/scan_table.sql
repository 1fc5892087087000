SELECT * FROM cbg_b19_2019
