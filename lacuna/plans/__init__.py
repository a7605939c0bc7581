"""Jobs: each reads the service's tables from a folder and runs one computation end to end.

Every job is a function ``(spark, data_dir, **parameters) -> DataFrame``; the
parameters default to the request in :mod:`lacuna.plans.defaults`.
"""
