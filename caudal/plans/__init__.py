"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)``, reads the
named Parquet tables of that folder and returns a DataFrame; jobs that write
do so under a fresh run folder of the session's shared work root."""
