SELECT id, seats, min_seats, max_seats FROM cafe_rows
