"""Jobs of ``(spark, tables_dir, ...)`` that compose sources and operators end to end."""
