"""Reports built directly on the raw tables: trip metrics, data quality audits and bike-share usage."""
