SELECT * FROM assigned
