"""tillroll: a Spark-native retail order analytics library.

It reads product, cart and user snapshots (or the raw API response bodies they
come from), checks their quality, cleans and labels the catalogue, prices cart
items into order lines, maintains a star schema (product and user dimensions,
an order-line fact table and a dated category summary) and produces revenue
KPIs, a dated report and analyses over the stored facts.

Layout:

* ``functions``  -- column expressions (title cleaning, labels, money, dates)
* ``sources``    -- table, payload, file and raw-zone readers
* ``sinks``      -- Parquet, JSON, CSV and document writers
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- ready-made jobs that read a folder of tables
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
