SELECT * FROM actor
