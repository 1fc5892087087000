SELECT row_count, table_name[-4:] AS survey_year FROM load_audit WHERE table_name ^@ 'cbg_b19'
