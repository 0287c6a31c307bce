"""End-to-end jobs. Each public function takes ``(spark, tables_dir)`` and
returns a lazy DataFrame over the tables found in ``tables_dir``."""
