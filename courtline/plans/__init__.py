"""Jobs over a data folder of landed tables: each returns a DataFrame."""
