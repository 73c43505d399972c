"""storehouse: a retail sales warehouse built on Spark DataFrames.

Daily order, order-line, user and product loads land as JSON, are appended to
or replace bronze tables, are exposed as silver views, and feed a gold star
schema: type-2 customer history with stable sequence keys, product and date
dimensions, a line-level sales fact with each order's USD total allocated to
its lines, and incrementally refreshed daily and per-category sales.

Sub-packages:

* ``functions``  Column-level helpers: exact money, hash keys, draws, time.
* ``sources``    Bronze schemas, landing JSON readers and writers, loads.
* ``operators``  Reusable DataFrame -> DataFrame operators: latest rows per
  key, watermarks and merges, SCD2 history, sequence keys, data-quality
  checks and business rules.
* ``plans``      The retail models and jobs composed from the operators.
* ``streaming``  Structured Streaming versions of the loads and refreshes.
"""

__version__ = "0.1.0"
