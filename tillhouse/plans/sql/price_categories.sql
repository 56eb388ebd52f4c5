SELECT id, price, price_category FROM menu_rows
