SELECT * FROM unique_films
