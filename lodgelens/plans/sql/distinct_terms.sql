SELECT id, list_sort(list_filter(list_distinct(tokens), lambda token: token <> '')) AS terms
FROM homes WHERE tokens IS NOT NULL
