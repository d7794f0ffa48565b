"""Whole jobs built from the operators: KPI reports, audits, ingestion and the warehouse."""
