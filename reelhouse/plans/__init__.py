"""The layered pipelines: bronze landing, silver loads, gold tables, reports."""
