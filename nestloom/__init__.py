"""nestloom: flat feeds to nested records on Spark.

The library reads headerless delimited feeds by position, attaches any number
of child tables to a parent as lists, and exports each nested record as one
line of XML or readable text. Everything is expressed with DataFrame
operations and built-in Spark expressions, so Catalyst plans the joins and
aggregations and no row passes through Python.
"""

__version__ = "0.1.0"
