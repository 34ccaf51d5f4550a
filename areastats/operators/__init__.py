"""DataFrame operators: ingest, geography, roll-ups, reshaping and the statistics built on them."""
