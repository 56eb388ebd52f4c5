SELECT id, name, price, price_category FROM menu_rows
