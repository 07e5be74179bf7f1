"""Jobs that prepare text corpora for language-model training: de-duplication, filtering, formatting,
scoring, tokenization and sharding.  Each module holds one operator over DataFrames and the report
function ``(spark, folder)`` that applies it to a folder's stored tables."""
