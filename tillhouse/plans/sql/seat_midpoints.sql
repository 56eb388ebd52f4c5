SELECT id, min_seats, max_seats, avg_seats FROM cafe_rows
