"""Runnable jobs over a folder of input tables.

Each public function here takes ``(spark, tables)``, where ``tables`` is a
folder holding the input tables as ``NAME.parquet``, runs one job end to end
(writing its outputs under the session's checkpoint folder where the job has
outputs) and returns the job's result as a DataFrame.
"""
