"""rowfreight: record migration and reconciliation on Spark DataFrames.

Landed CSV lines and stored REST replies are parsed into records, mapped and
checked against each job's field mapping, synced into a target by key and cut
into delivery batches. Receipts, rejects, audit events and checkpoints are
ordinary tables, so progress, status and resume are Spark queries.
"""

__all__ = ["tables", "session"]
