"""Predefined pipelines (plans) that run the jobs and operators on a captured dataset.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Streaming plans
process the entire capture in a temporary workspace and return the final contents of the sink. Plans
whose results can be expressed in SQL also have a DuckDB query as an independent reference.
"""
