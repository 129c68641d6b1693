"""Removes the identity of deleted members from the stored event history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.members import APPLY_MEMBER_CHANGES_SQL, apply_member_changes
from tidemark.session import new_run_dir, shared_dir
from tidemark.sources.tables import Tables, schema_of
from tidemark.sources.versioned import read_latest, write_version

# Who a row belongs to: its member or, without one, its cookie.
_OWNER = "coalesce('m' || member_id, 'c' || anon_id)"


def deleted_members(members: DataFrame, member_updates: DataFrame) -> DataFrame:
    """Ids that the snapshot or an insert knows and the current member table does not."""
    known = members.select("member_id").union(member_updates.filter("op = 'insert'").select("member_id"))
    return known.distinct().join(apply_member_changes(members, member_updates), "member_id", "left_anti")


def erased_owners(events: DataFrame, deleted: DataFrame) -> DataFrame:
    """owner and deleted_id: every deleted member, and every cookie one of them
    used (counted for the smallest id where several did)."""
    cookies = (events.select("member_id", "anon_id").filter("anon_id IS NOT NULL").distinct()
               .join(deleted, "member_id").groupBy("anon_id").agg(F.min("member_id").alias("deleted_id")))
    return (deleted.select(F.concat(F.lit("m"), F.col("member_id").cast("string")).alias("owner"),
                           F.col("member_id").alias("deleted_id"))
            .unionAll(cookies.select(F.concat(F.lit("c"), F.col("anon_id")), "deleted_id")))


def without_identity(events: DataFrame, owners: DataFrame) -> DataFrame:
    """``events`` with member_id and anon_id null and erased true where the row's
    owner is in ``owners``.  Rows that an earlier run erased stay erased."""
    before = F.col("erased") if "erased" in events.columns else F.lit(False)
    found = events.withColumn("owner", F.expr(_OWNER)).join(owners.withColumn("hit", F.lit(True)), "owner", "left")
    kept = lambda c: F.when(F.col("hit").isNull(), F.col(c)).alias(c)
    return found.select(*[kept(c) if c in ("member_id", "anon_id") else c for c in events.columns if c != "erased"],
                        (before | F.col("hit").isNotNull()).alias("erased"))


def erase_deleted_members(events: DataFrame, members: DataFrame, member_updates: DataFrame,
                          out_dir: str) -> dict[str, str]:
    """Writes the event table without deleted members' identity, and how many
    rows each of them lost by this run (0 for those without any).

    ``events`` is the raw table or the newest version written here; either way a
    second run leaves what readers see unchanged.  Anonymous rows of a deleted
    member's cookie are erased too, rows of members that still exist never.
    Older versions still hold the erased values: remove them once no reader
    needs them.
    """
    shared_dir(events.sparkSession)
    owners = erased_owners(events, deleted_members(members, member_updates)).checkpoint()
    paths = {"events": os.path.join(out_dir, "events"), "counts": os.path.join(out_dir, "counts")}
    rows = events.groupBy(F.expr(_OWNER).alias("owner")).agg(F.count(F.lit(1)).alias("n"))
    counts = (owners.join(rows, "owner", "left").groupBy(F.col("deleted_id").alias("member_id"))
              .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_erased")))
    write_version(counts, paths["counts"])
    write_version(without_identity(events, owners), paths["events"])
    return paths


def erase_deleted_members_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole event history as written without deleted members' identity."""
    t = Tables(spark, root)
    paths = erase_deleted_members(t.web_events, t.members, t.member_updates, new_run_dir(spark, "erase_deleted_members"))
    return read_latest(spark, paths["events"], schema_of("web_events").add("erased", "boolean"))


ERASE_DELETED_MEMBERS_SQL = f"""
WITH deleted AS (
  SELECT member_id FROM members UNION SELECT member_id FROM member_updates WHERE op = 'insert'
  EXCEPT SELECT member_id FROM ({APPLY_MEMBER_CHANGES_SQL})
),
cookies AS (SELECT DISTINCT anon_id FROM web_events WHERE member_id IN (FROM deleted)),
marked AS (
  SELECT *, coalesce(member_id IN (FROM deleted), anon_id IN (FROM cookies), false) AS erased FROM web_events
)
SELECT * REPLACE (CASE WHEN NOT erased THEN member_id END AS member_id,
                  CASE WHEN NOT erased THEN anon_id END AS anon_id)
FROM marked"""
