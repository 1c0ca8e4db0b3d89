"""caudal: a Spark-native lake for daily hydro reservoir data.

The package lands yearly inflow (ENA) source files as raw text, types and
upserts them into a trusted table, serves paged date-range queries, profiles
and cleans the data, and computes the trend, seasonality, annual-peak and
distribution views behind the dashboards.  Every job is a DataFrame plan:
column names, paths and clocks are parameters, and all heavy work runs on
Spark executors.

Layout:
    functions/  column expressions (parsing, calendar, rounding)
    sources/    readers and writers (catalog, downloads, raw layer, sinks)
    operators/  DataFrame -> DataFrame transforms
    plans/      end-to-end jobs over a folder of tables
    streaming/  Structured Streaming jobs over the raw layer
"""

__version__ = "0.1.0"
