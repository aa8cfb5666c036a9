"""Jobs over a folder of tables, each a function (spark, folder) -> DataFrame, and the ingest job."""
