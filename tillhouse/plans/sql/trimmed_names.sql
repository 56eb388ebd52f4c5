SELECT id, name, location FROM cafe_rows
