"""Column functions against values written by hand."""

import pytest
from pyspark.sql import functions as F
from tidemark.functions.text import form_decode
from tidemark.plans.members import duplicate_member_emails


def test_bare_percent_signs_stay(spark):
    rows = [("100%+cotton",), ("50%",), ("a%20b%zz",), ("%C3%A9",)]
    found = spark.createDataFrame(rows, "q string").select(form_decode(F.col("q"))).collect()
    assert [r[0] for r in found] == ["100% cotton", "50%", "a b%zz", "é"]


def test_emails_are_trimmed_of_any_white_space(spark):
    members = spark.createDataFrame([(1, "A@x.example\t"), (2, " a@x.example")], "member_id bigint, email string")
    found = duplicate_member_emails(members.withColumn("signup_time", F.lit(None).cast("timestamp_ntz"))).collect()
    assert [(r.email_norm, r.member_ids) for r in found] == [("a@x.example", [1, 2])]
