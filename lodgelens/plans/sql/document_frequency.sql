SELECT term, df, n_documents, n_documents / df AS idf FROM vocabulary
