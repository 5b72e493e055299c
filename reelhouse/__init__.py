"""reelhouse: a Spark-native batch pipeline for a movie catalogue.

Weekly deliveries of twelve datasets (movies, five bridge tables and six
dimensions) are landed as bronze tables, cleaned into date-partitioned
silver tables with repeatable upserts and partition replacement, joined
into gold tables and summarised into reports and audits.  Everything is
expressed with DataFrame and Spark SQL operations over Parquet, so that
Catalyst and adaptive query execution choose the physical plan.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
