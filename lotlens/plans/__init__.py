"""End-to-end jobs, each a function of ``(spark, folder)`` over the listing tables."""
