"""Jobs: read a deployment's tables, run operators, write or return results.

Every query function takes (spark, root) where root is the folder holding the
deployment's tables, plus keyword parameters with documented defaults.
"""
