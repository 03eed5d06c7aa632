"""The conversion's tables and reports, built as lazy Spark plans."""
