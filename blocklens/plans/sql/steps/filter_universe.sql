SELECT * FROM stack_vintages WHERE b19001e1 > 0
