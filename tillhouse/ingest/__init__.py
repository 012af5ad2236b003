"""Batch ingestion: extract source API responses to JSON in the landing zone, then load typed bronze tables."""
