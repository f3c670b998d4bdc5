"""Reading and writing: schemas, CSV files, output tables and shared scratch space."""
