SELECT b.update_id, id,
       CASE WHEN b.items IS NOT NULL THEN len(list_filter(a.items, lambda item, place:
           len(list_filter(a.items[1:place], lambda other: other = item))
           <= len(list_filter(b.items, lambda other: other = item))
       )) END::INT AS n_kept
FROM homes a JOIN updates b USING (id) WHERE NOT b.removed
