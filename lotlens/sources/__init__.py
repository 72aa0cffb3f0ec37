"""Sources and sinks: Parquet tables, raw CSV drops, text reports and staged tables."""
