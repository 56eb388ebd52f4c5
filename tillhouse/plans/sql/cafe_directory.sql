SELECT id, name, location, seats FROM cafes
