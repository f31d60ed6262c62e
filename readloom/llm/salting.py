"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, pmod, sequence

from readloom.workspace import broadcast_if_small

ROWS_PER_SALT = 500


class Salting:
    """Detects hot keys with more than `limit` rows and allocates one salt value per `limit` rows, rounded up."""

    def __init__(self, df: DataFrame, key: str, limit: int = ROWS_PER_SALT):
        hot_key_counts = df.groupBy(key).count().filter(col("count") > limit)
        self.key = key
        self.hot = broadcast_if_small(
            hot_key_counts.select(
                key, ceil(col("count") / limit).cast("int").alias("salts")
            )
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a `salt` column by hashing each row to one of its key's salt values."""
        salt = coalesce(pmod(F.hash(*df.columns), "salts"), lit(0))
        return df.join(self.hot, self.key, "left").select(
            *df.columns, salt.alias("salt")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `salt` value of its key."""
        salts = sequence(lit(0), coalesce("salts", lit(1)) - 1)
        return df.join(self.hot, self.key, "left").select(
            *df.columns, explode(salts).alias("salt")
        )

    def join(self, skewed_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Inner join on the key, salting hot keys in `skewed_df` and replicating their rows in `other_df`."""
        return (
            self.deal(skewed_df)
            .join(self.replicate(other_df), [self.key, "salt"])
            .drop("salt")
        )
