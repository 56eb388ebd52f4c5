SELECT id, price, cost, margin_percentage FROM menu_rows
