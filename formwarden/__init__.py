"""formwarden: governed questionnaire data on Spark.

Validates landed form responses against a registry of forms and field rules,
de-identifies protected answers, quarantines unclassified fields, writes raw
and curated layers, manages the registry, audits drift and access, and reports
on pipeline health and responses. Everything is expressed with DataFrame,
Spark SQL and Structured Streaming operations.
"""

__all__ = ["session"]
