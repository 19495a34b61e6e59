"""Encryption: the published known-answer vector, round trips, ciphertext
length, NULL handling, wrong keys and key rotation."""

import base64
import math

from pyspark.sql import functions as F

from tillroll.functions.crypto import decrypt, encrypt
from tillroll.operators import protect
from tillroll.sources.tables import read_table

# AES-128 test key and IV of NIST SP 800-38A; the second key is made up.
KEY = "2b7e151628aed2a6abf7158809cf4f3c"
IV = "000102030405060708090a0b0c0d0e0f"
OTHER_KEY = "0f0e0d0c0b0a09080706050403020100"


def test_known_answer(spark):
    df = spark.createDataFrame([(bytes.fromhex("6bc1bee22e409f96e93d7e117393172a").decode("latin-1"),)], "s string")
    # The plaintext bytes are not valid UTF-8 text, so encrypt the raw bytes.
    raw = df.select(
        F.base64(
            F.aes_encrypt(F.unhex(F.lit("6bc1bee22e409f96e93d7e117393172a")), F.unhex(F.lit(KEY)),
                          F.lit("CBC"), F.lit("PKCS"), F.unhex(F.lit(IV)))
        ).alias("e")
    ).first().e
    sealed = base64.b64decode(raw)
    assert sealed[:16].hex() == IV
    assert sealed[16:32].hex() == "7649abac8119b246cee98e9b12e9197d"
    text = df.select(encrypt(F.lit("abc"), KEY, IV).alias("e")).first().e
    assert base64.b64decode(text)[:16].hex() == IV


def test_round_trip_lengths_and_wrong_key(spark):
    values = [None, "", "Jōzuvo Sunka", "x" * 100, " Leading space", "ÄÖÜ" * 7]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(
        "s",
        encrypt(F.col("s"), KEY).alias("e"),
    ).select("s", "e", decrypt(F.col("e"), KEY).alias("d"), decrypt(F.col("e"), OTHER_KEY).alias("w"))
    for r in out.collect():
        if r.s is None:
            assert r.e is None and r.d is None
            continue
        n = len(r.s.encode("utf-8"))
        assert len(r.e) == 4 * math.ceil((32 + 16 * (n // 16)) / 3)
        assert "\n" not in r.e
        assert r.d == r.s
        assert r.w != r.s


def test_customer_columns_and_rotation(spark, data_dir):
    shoppers = read_table(spark, f"{data_dir}/odd", "shoppers")
    sealed = protect.encrypt_columns(shoppers, KEY)
    assert sealed.columns == ["customer_id", "first_name", "last_name", "address", "phone_number"]
    rotated = protect.key_rotation(sealed, KEY, OTHER_KEY)
    opened = protect.decrypt_columns(rotated, OTHER_KEY)
    want = shoppers.select(*sealed.columns)
    assert opened.exceptAll(want).count() == 0 and want.exceptAll(opened).count() == 0
    stale = protect.decrypt_columns(rotated, KEY).where(F.col("first_name").isNotNull())
    assert stale.join(want, ["customer_id", "first_name"]).count() == 0


def test_gcm_detects_tampering(spark):
    df = spark.createDataFrame([("Jōzuvo Sunka",), (None,)], "s string")
    sealed = df.select("s", encrypt(F.col("s"), KEY, mode="GCM").alias("e"))
    tampered = sealed.withColumn(
        "t", F.base64(F.concat(F.unbase64("e"), F.lit(b"x").cast("binary")))
    )
    got = tampered.select(
        "s", decrypt(F.col("e"), KEY, mode="GCM").alias("d"), decrypt(F.col("t"), KEY, mode="GCM").alias("x")
    ).collect()
    for r in got:
        assert r.d == r.s
        assert r.x is None


def test_keys_are_redacted_from_plans(spark):
    from tillroll.session import RECOMMENDED_CONF

    # The session may have the recommended settings from an earlier test.
    spark.conf.unset("spark.sql.redaction.string.regex")
    plain = spark.range(1).select(encrypt(F.lit("x"), KEY).alias("e"))
    assert KEY in plain._jdf.queryExecution().toString()
    spark.conf.set("spark.sql.redaction.string.regex", RECOMMENDED_CONF["spark.sql.redaction.string.regex"])
    try:
        df = spark.range(1).select(encrypt(F.lit("x"), KEY).alias("e"))
        assert KEY not in df._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.redaction.string.regex")
