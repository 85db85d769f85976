"""reelhouse: a PySpark lakehouse for streaming-media analytics.

Raw exports and the client event stream land in a raw (bronze) layer, are
validated, standardized and deduplicated into dimensions and facts (silver),
and are rolled up into daily marts (gold).  KPI views, analyst queries,
dashboard datasets, data-quality checks and late-data refresh jobs sit on top.

Everything is expressed with the DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scans and plan the shuffles.

Layout:

* ``functions``  column expressions shared by every layer (cleaning, dates,
  ratios, surrogate keys)
* ``sources``    declared feed schemas, readers and table writers
* ``operators``  DataFrame -> DataFrame transformations (quality, dedup,
  dimensions, facts, marts, views, analyses, dashboards, checks, refresh)
* ``streaming``  the event-stream landing job
* ``plans``      named jobs over a folder of raw tables, one per report or table
"""

__version__ = "0.1.0"
