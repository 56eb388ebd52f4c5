SELECT id, quantity, unit_price, total_price FROM all_lines WHERE origin = 'history'
