SELECT * REPLACE (
    trim(name, ' ') AS name,
    (SELECT flag FROM flags WHERE text = m.is_available) AS is_available,
    (SELECT flag FROM flags WHERE text = m.is_vegan) AS is_vegan,
    (SELECT flag FROM flags WHERE text = m.is_gluten_free) AS is_gluten_free)
FROM menu_items m
