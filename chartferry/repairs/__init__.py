"""Repair jobs for a target that already contains migrated rows.

Each job writes its planned changes to a report before applying them. Deleted rows are archived
and rows edited by staff are left unchanged. The jobs are idempotent, so a second run makes no
changes.
"""
