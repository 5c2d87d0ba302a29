SELECT id, city FROM homes WHERE list_contains(tokens, 'garden')
