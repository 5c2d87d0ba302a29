SELECT count(*) AS n_documents FROM listings WHERE description <> ''
