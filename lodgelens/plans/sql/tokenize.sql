SELECT id, tokens FROM homes WHERE tokens IS NOT NULL
