"""Mortgage credit-risk analytics on Spark DataFrames.

The package turns monthly loan-level deliveries of residential mortgage books
into typed tapes, arrears states, risk parameters, IFRS 9 stages and expected
credit losses, and builds the reports, reconciliations and lending-policy
controls that depend on them. Every job is a function from DataFrames to
DataFrames; the ``*_job`` functions read the stored tables from a folder.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
