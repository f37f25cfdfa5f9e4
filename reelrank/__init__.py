"""Item-based movie recommendation and rating analytics on Spark DataFrames."""
