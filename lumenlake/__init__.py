"""lumenlake: a layered retail lake on Spark.

Raw retail tables (categories, products, stores, sale records and warranty
claims) are landed unchanged in Bronze, cleaned into Silver, modelled as a
star schema in Gold, checked by data-quality rules and profiled. Every step is
a lazy DataFrame plan that Catalyst optimises; only writes, the quality gate
and streaming queries run eagerly.

Subpackages:

- ``functions``: column expressions (date parsing, surrogate keys, text).
- ``operators``: generic DataFrame-in, DataFrame-out building blocks.
- ``sources``: raw tables, CSV landing files and the layered lake.
- ``plans``: the retail model and every job built from it.
- ``streaming``: Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
