"""Short-term rental analytics on PySpark: markets, hosts, guests, keywords, maps, alternatives."""
