"""The audit jobs and reports, each a function ``(spark, base_dir) -> DataFrame``."""
