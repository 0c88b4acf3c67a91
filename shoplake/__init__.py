"""shoplake: the daily loads of a retail shop's data lake as Spark jobs.

Operational tables land in a dated bronze layer, become de-duplicated Parquet
silver tables, and feed an insert-only warehouse of eight dimensions and two
facts. Reports, data-quality checks, streaming loads and market-basket mining
run over the same tables. Every step is a DataFrame transformation; I/O stays
at the edges (``shoplake.sources``).
"""

__version__ = "0.1.0"
