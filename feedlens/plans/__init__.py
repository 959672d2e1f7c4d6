"""End-to-end jobs and reports. Each public job takes (spark, tables_dir)."""
