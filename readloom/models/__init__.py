"""Models of base errors and call quality, trained with Spark ML."""
