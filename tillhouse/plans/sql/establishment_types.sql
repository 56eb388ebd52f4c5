SELECT id, avg_seats, has_wifi, has_sockets, establishment_type FROM cafe_rows
