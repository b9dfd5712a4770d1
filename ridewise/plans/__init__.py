"""Jobs over a folder of tables, each a function of (spark, tables_dir)."""
