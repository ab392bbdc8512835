"""Incremental ingestion of newly landed workbook rows with Structured Streaming."""
