"""Encryption of account access tokens at rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admetrics.operators.crypto import decrypt_columns, encrypt_columns
from admetrics.session import run_folder
from admetrics.sources.tables import Tables


def _store_ciphers(spark: SparkSession, data_dir: str, key: bytes, out: str) -> DataFrame:
    accounts = Tables(spark, data_dir).ad_accounts.select("account_id", "access_token")
    encrypt_columns(accounts, {"access_token": "token_cipher"}, key).write.mode("overwrite") \
        .parquet(f"{out}/account_tokens")
    return spark.read.parquet(f"{out}/account_tokens")


def encrypt_account_tokens(spark: SparkSession, data_dir: str, key: bytes | None = None,
                           out: str | None = None) -> DataFrame:
    """Store account tokens as AES-256-GCM ciphertext only; returns the stored table.

    `key` (32 bytes) is supplied by the caller; without one a random key is drawn
    for this run, so the stored ciphertext is only readable by this run.
    """
    folder = out or run_folder(spark, "encrypt_account_tokens")
    return _store_ciphers(spark, data_dir, key or os.urandom(32), folder)


def decrypt_account_tokens(spark: SparkSession, data_dir: str, key: bytes | None = None,
                           out: str | None = None) -> DataFrame:
    """Encrypt the tokens with `key`, decrypt them back, and show another key yields nothing."""
    key = key or os.urandom(32)
    wrong = bytes(b ^ 0xFF for b in key)
    folder = out or run_folder(spark, "decrypt_account_tokens")
    stored = _store_ciphers(spark, data_dir, key, folder)
    right = decrypt_columns(stored.select("account_id", "token_cipher", F.col("token_cipher").alias("_c2")),
                            {"token_cipher": "access_token"}, key)
    both = decrypt_columns(right, {"_c2": "_wrong"}, wrong)
    return both.select(
        "account_id", "access_token",
        F.when(F.col("access_token").isNotNull(), F.col("_wrong").isNull()).alias("wrong_key_null"),
    )
