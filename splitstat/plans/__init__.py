"""Jobs: each reads the feed tables from a data folder, runs one analysis
and returns a DataFrame (writing tables where the job's purpose is a table).
Every job takes ``(spark, data_dir)``."""
