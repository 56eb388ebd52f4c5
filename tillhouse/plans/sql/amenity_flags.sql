SELECT id, has_sockets, has_toilet, has_wifi, can_take_calls FROM cafe_rows
