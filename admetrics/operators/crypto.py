"""Column encryption with AES-256-GCM (random 12-byte IV first, tag last).

The key never appears as a literal: it travels as a column of a one-row
key table joined to the data, so plans, logs and outputs do not show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_table(spark: SparkSession, key: bytes, name: str = "_key") -> DataFrame:
    if len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    return spark.createDataFrame([(bytearray(key),)], f"{name} binary")


def _with_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(keys.withColumn("_one", F.lit(1))), "_one") \
        .drop("_one")


def encrypt_columns(df: DataFrame, columns: dict[str, str], key: bytes) -> DataFrame:
    """Replace each text column `src` by `columns[src]` holding its GCM ciphertext (NULL stays NULL)."""
    keyed = _with_key(df, key_table(df.sparkSession, key))
    out = [c for c in df.columns if c not in columns]
    enc = [F.aes_encrypt(F.encode(F.col(src), "UTF-8"), F.col("_key"), F.lit("GCM")).alias(dst)
           for src, dst in columns.items()]
    return keyed.select(*out, *enc)


def decrypt_columns(df: DataFrame, columns: dict[str, str], key: bytes) -> DataFrame:
    """Replace each ciphertext column by its decrypted text; a wrong key or bad input gives NULL."""
    keyed = _with_key(df, key_table(df.sparkSession, key))
    out = [c for c in df.columns if c not in columns]
    dec = [F.decode(F.try_aes_decrypt(F.col(src), F.col("_key"), F.lit("GCM")), "UTF-8").alias(dst)
           for src, dst in columns.items()]
    return keyed.select(*out, *dec)
