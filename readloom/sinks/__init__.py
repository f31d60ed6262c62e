"""Writers for datasets partitioned by run and for text formats used by external tools."""
