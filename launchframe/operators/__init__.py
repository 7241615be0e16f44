"""Generic DataFrame operators: they take DataFrames and column names and know nothing of launches."""
