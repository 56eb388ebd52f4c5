SELECT id, nullif(raw.price, '') AS price_text, m.price, nullif(raw.cost, '') AS cost_text, m.cost
FROM menu_rows m JOIN menu_items raw USING (id)
