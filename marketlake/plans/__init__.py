"""Jobs: each reads the tables under a base folder, runs its operators and
returns the result table. Job functions take ``(spark, base_dir)``."""
