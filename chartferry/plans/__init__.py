"""Load steps that migrate records into the target, and the pipeline that orchestrates them.

Each ``load_*`` function takes a :class:`chartferry.run.Run`, updates its target and is
idempotent. A companion function taking ``(spark, export_dir)`` dry-runs the load against an
export and returns the result.
"""
