"""Data quality audits and cleansing for the log, catalogue and star schema."""
