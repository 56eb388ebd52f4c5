SELECT id, price, cost, gross_margin FROM menu_rows
