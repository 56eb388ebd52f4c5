SELECT id, nullif(cafes.seats, '') AS seats_text, cafe_rows.seats FROM cafe_rows JOIN cafes USING (id)
