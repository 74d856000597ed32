"""Jobs over the landed tables. Each public function takes ``(spark, tables_dir, ...)`` and returns a DataFrame."""
