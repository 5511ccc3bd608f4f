"""lakecheck: a Spark-native data-quality and analytics engine.

It cleans raw multi-tenant extracts into typed, flagged silver tables, evaluates configurable
quality rules in shared scans, keeps a graded history of the results, rolls them up into KPIs,
quality and readiness scores, and prepares grounded context for tables of questions.  Every
operator is a plain function over DataFrames and Columns, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
