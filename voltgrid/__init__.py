"""voltgrid: Spark jobs for an electric-vehicle charging network.

The package turns a charging operator's raw data (a public session feed, a
platform database export and device, order, wallet and account event logs)
into hourly station load, forecasts, reports, bills and live device state.
Everything is expressed with DataFrames, MLlib and Structured Streaming so
that Catalyst plans the work and it scales out with the cluster.

Layout:

* ``sources``   - declared schemas and readers for every input table.
* ``functions`` - column expressions shared by the jobs (time, text, money, geo).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - runnable jobs ``(spark, root) -> DataFrame`` over a table folder.
* ``streaming`` - Structured Streaming jobs over the device log and dashboards.
"""

__version__ = "0.1.0"
