"""tessera: a PySpark warehouse library.

It lands raw CRM/ERP retail extracts in a bronze layer, cleans them into typed silver
tables, publishes a gold star schema (customer and product dimensions with dense
surrogate keys, and a sales fact), and runs the reporting, audit, delivery and streaming
jobs that a data team builds on top of that schema. Everything is expressed with the
DataFrame API so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
