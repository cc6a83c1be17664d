"""DataFrame -> DataFrame operators of the index engine, reports and keyword mining."""
