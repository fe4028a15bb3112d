SELECT * FROM star_join
