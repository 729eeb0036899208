"""Storage layer: catalog tables, table merges, file exports and JDBC databases."""
