"""Jobs over a folder of tables: each public function takes (spark, tables_dir) and returns a DataFrame."""
