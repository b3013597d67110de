"""Batch jobs.

Every job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Jobs that persist
output also take ``work_dir``; see :class:`shelfrank.plans.workspace.Workspace`. Each ``*_sql``
module is a DuckDB SQL reference implementation of its sibling module, used by the tests.
"""
