"""Analytic jobs. Each public job has a DataFrame-level core and a (spark, tables_dir) entry point."""
