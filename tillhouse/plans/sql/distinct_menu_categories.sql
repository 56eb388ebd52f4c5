SELECT DISTINCT category FROM menu_items
