"""clickweave: web-log, clickstream and device-event analytics on Spark.

Jobs are plain functions from DataFrame to DataFrame, shared by batch and
streaming code, with reading and writing kept at the edges:

* ``clickweave.sources`` and ``clickweave.sinks`` read and write tables,
  message logs, JDBC tables and document collections.
* ``clickweave.functions`` holds column expressions (tokenising, strict
  integer parsing, zoned log times, IPv4 numbers, JSON checks).
* ``clickweave.operators`` holds the cleaning, reporting, JSON, cell-store
  and model-training operators.
* ``clickweave.streaming`` runs operators as restart-safe streaming jobs.
* ``clickweave.plans`` composes operators into runnable jobs that take a
  folder of input tables.
"""

__version__ = "0.1.0"
