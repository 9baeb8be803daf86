"""strata: a Spark-native retail data warehouse.

Raw CRM and ERP feeds are loaded into a bronze layer, cleansed into silver, modelled as a gold
star schema and reported on.  Every step is a function from DataFrames to DataFrames built from
built-in Spark expressions, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
