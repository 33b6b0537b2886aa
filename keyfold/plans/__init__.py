"""Jobs over the tables: each takes a SparkSession and the folder of tables and returns a DataFrame."""
