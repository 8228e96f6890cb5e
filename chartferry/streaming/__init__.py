"""Streaming jobs that keep the target in sync while the practice still uses the legacy system.

Each ``follow_*`` function starts a Structured Streaming query on any streaming DataFrame with the
source table's schema. Checkpoints are stored alongside the output so that a stopped query resumes
where it left off, and reprocessing a batch is idempotent.
"""
