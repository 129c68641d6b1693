"""Member table maintenance from the snapshot and the change feed.

The feed may deliver a change twice (identical rows) and out of order.
Changes of a member take effect in order of (seq, change_time, change_id):

* ``insert`` creates the member when absent, with email, country and tier
  from the change (profile fields unknown, signup at the change time);
* ``update`` sets each of email, country and tier that it carries;
* ``delete`` removes the member;
* any other change to an absent member (and an insert for a present one)
  is ignored.

Whether a member exists before a change depends only on the last insert
or delete before it, so the replay needs no row-by-row loop: a carried
"exists" flag decides which changes apply, a running count of applied
creations numbers the member's incarnations, and field values are carried
forward within an incarnation.  All steps run per (member, seq range)
with the bucketed operators, so a member with a very long history is
still spread over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import (carry_forwards, previous_row, running_totals,
                                         with_time_bucket)
from tidemark.plans.web_events import VALID_EVENTS_SQL, valid_events
from tidemark.session import new_run_dir
from tidemark.sources.tables import Tables, schema_of
from tidemark.sources.versioned import read_latest, write_version

# Moment the member snapshot was taken: the start of version 1.
SNAPSHOT_TIME = "2026-03-01 00:00:00"
# Fields a change can set, and fields only known from the snapshot.
CHANGED_FIELDS = ["email", "country", "tier"]
PROFILE_FIELDS = ["display_name", "birth_year", "marketing_opt_in", "signup_time"]
# Changes per member handled together in one ordered bucket.
SEQ_BUCKET = 256

MEMBER_COLUMNS = ["member_id", "display_name", "email", "country", "tier", "birth_year",
                  "marketing_opt_in", "signup_time", "version", "updated_time"]
HISTORY_COLUMNS = ["member_id", "version", "email", "country", "tier", "valid_from",
                   "valid_to", "is_current"]



def _change_order():
    """Replay order: snapshot first, then seq, change_time, change_id."""
    return [F.col("_rank"), F.col("seq"), F.col("change_time").asc_nulls_first(),
            F.col("change_id").asc_nulls_first()]


def _snapshot_time():
    return F.lit(SNAPSHOT_TIME).cast("timestamp_ntz")


def distinct_changes(member_updates: DataFrame) -> DataFrame:
    """One row per change_id (redeliveries are identical copies)."""
    return member_updates.dropDuplicates(["change_id"])


def applied_states(members: DataFrame, member_updates: DataFrame) -> DataFrame:
    """Every snapshot row and applied change, each with the member's state
    after it: op, seq, change_time, change_id, ``_at`` (start of the state:
    the snapshot time or the change time) and the member fields."""
    snap = members.select(
        "member_id", F.lit("snapshot").alias("op"), F.lit(1).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp_ntz").alias("change_time"),
        F.lit(None).cast("bigint").alias("change_id"), _snapshot_time().alias("_at"),
        *CHANGED_FIELDS, *PROFILE_FIELDS, F.lit(0).alias("_rank"))
    changes = distinct_changes(member_updates).select(
        "member_id", "op", "seq", "change_time", "change_id",
        F.col("change_time").alias("_at"), *CHANGED_FIELDS,
        F.lit(None).cast("string").alias("display_name"),
        F.lit(None).cast("int").alias("birth_year"),
        F.lit(None).cast("boolean").alias("marketing_opt_in"),
        F.col("change_time").alias("signup_time"), F.lit(1).alias("_rank"))
    rows = snap.unionByName(changes).filter(F.col("member_id").isNotNull())
    rows = rows.withColumn("_bucket", F.when(F.col("_rank") == 0, F.lit(-1))
                           .otherwise(F.floor(F.col("seq") / SEQ_BUCKET)))
    op = F.col("op")
    creates = op.isin("snapshot", "insert")
    mark = F.when(creates, F.lit(True)).when(op == "delete", F.lit(False))
    rows = carry_forwards(rows, ["member_id"], _change_order(), {"_existed": mark}, inclusive=False)
    existed = F.coalesce(F.col("_existed"), F.lit(False))
    applied = ((op == "snapshot") | ((op == "insert") & ~existed)
               | (op.isin("update", "delete") & existed))
    rows = rows.filter(applied).drop("_existed")
    rows = running_totals(rows, ["member_id"], _change_order(),
                          {"_gen": F.when(creates, 1).otherwise(0)})
    carried = {f"_s_{f}": F.when(creates | F.col(f).isNotNull(), F.struct(F.col(f).alias("v")))
               for f in CHANGED_FIELDS}
    carried["_profile"] = F.when(creates, F.struct(*[F.col(f) for f in PROFILE_FIELDS]))
    rows = carry_forwards(rows, ["member_id", "_gen"], _change_order(), carried,
                          inclusive=True).drop(*CHANGED_FIELDS, *PROFILE_FIELDS)
    return rows.select(
        "member_id", "op", "seq", "change_time", "change_id", "_at", "_rank", "_bucket",
        *[F.col(f"_s_{f}.v").alias(f) for f in CHANGED_FIELDS],
        *[F.col(f"_profile.{f}").alias(f) for f in PROFILE_FIELDS])


def apply_member_changes(members: DataFrame, member_updates: DataFrame) -> DataFrame:
    """The current member table after the whole change feed."""
    states = applied_states(members, member_updates)
    order_key = F.struct("_rank", "seq", F.coalesce("change_time", _snapshot_time()),
                         F.coalesce("change_id", F.lit(-1)))
    state = F.struct(*[F.col(c) for c in ["op", "seq", "change_time",
                                          *CHANGED_FIELDS, *PROFILE_FIELDS]])
    last = states.groupBy("member_id").agg(F.max_by(state, order_key).alias("_s"))
    return (last.filter(F.col("_s.op") != "delete")
            .select("member_id", *[F.col(f"_s.{f}").alias(f) for f in
                                   ["display_name", "email", "country", "tier",
                                    "birth_year", "marketing_opt_in", "signup_time"]],
                    F.col("_s.seq").alias("version"),
                    F.col("_s.change_time").alias("updated_time")))


def _with_next_start(states: DataFrame) -> DataFrame:
    """Adds ``_next_at``, when the member's next state begins."""
    states = states.withColumn(
        "_rbucket", -F.col("_bucket"))
    reverse = [F.col("_rank").desc(), F.col("seq").desc(),
               F.col("change_time").desc_nulls_last(), F.col("change_id").desc_nulls_last()]
    return previous_row(states, ["member_id"], reverse, ["_at"], prefix="_next",
                          bucket="_rbucket")


def member_history_versions(members: DataFrame, member_updates: DataFrame) -> DataFrame:
    """Every state of every member with its validity interval
    [valid_from, valid_to); the current state has no valid_to."""
    states = _with_next_start(applied_states(members, member_updates))
    return (states.filter(F.col("op") != "delete")
            .select("member_id", F.col("seq").alias("version"), *CHANGED_FIELDS,
                    F.col("_at").alias("valid_from"), F.col("_next_at").alias("valid_to"),
                    F.col("_next_at").isNull().alias("is_current")))


def duplicate_member_emails(members: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by several members."""
    norm = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    m = members.select(norm.alias("email_norm"), "member_id", "signup_time") \
        .filter(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    out = m.groupBy("email_norm").agg(
        F.countDistinct("member_id").alias("n_members"),
        F.array_sort(F.collect_set("member_id")).alias("member_ids"),
        F.min("signup_time").alias("first_signup"))
    return out.filter(F.col("n_members") >= 2)


DUPLICATE_MEMBER_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_norm, count(DISTINCT member_id) AS n_members,
       list_sort(list(DISTINCT member_id)) AS member_ids, min(signup_time) AS first_signup
FROM members WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY 1 HAVING count(DISTINCT member_id) >= 2"""


def purchase_member_tier(raw_events: DataFrame, members: DataFrame,
                         member_updates: DataFrame) -> DataFrame:
    """Each valid purchase of a member with the tier the member had at the
    purchase time (as-of the change history).

    Member states become markers on the member's time line (the snapshot
    before all time, a delete as an 'unknown' marker); the purchase takes
    the last marker at or before it.  Markers sort before purchases at the
    same instant, and among themselves by version.  A state that ended before
    it began, because a later version carries an earlier time, never applied.
    """
    states = _with_next_start(applied_states(members, member_updates)).filter(
        F.col("_next_at").isNull() | (F.col("_next_at") > F.col("_at")))
    early = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    markers = states.select(
        "member_id", F.when(F.col("op") == "snapshot", early).otherwise(F.col("_at")).alias("_t"),
        F.lit(0).alias("_kind"), F.col("seq").alias("_ver"),
        F.struct(F.when(F.col("op") != "delete", F.col("tier")).alias("tier"),
                 (F.col("op") != "delete").alias("known")).alias("_state"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.lit(None).cast("timestamp_ntz").alias("event_time"))
    buys = (valid_events(raw_events)
            .filter((F.col("event_type") == "purchase") & F.col("member_id").isNotNull())
            .select("member_id", F.col("event_time").alias("_t"), F.lit(1).alias("_kind"),
                    F.lit(None).cast("bigint").alias("_ver"),
                    F.lit(None).cast("struct<tier:string,known:boolean>").alias("_state"),
                    "event_id", "event_time"))
    rows = with_time_bucket(markers.unionByName(buys), "_t", "day")
    rows = carry_forwards(rows, ["member_id"], [F.col("_t"), F.col("_kind"),
                                                F.col("_ver").asc_nulls_last()],
                          {"_asof": F.col("_state")}, inclusive=True)
    return (rows.filter(F.col("_kind") == 1)
            .select("event_id", "member_id", "event_time", F.col("_asof.tier").alias("tier"),
                    F.coalesce(F.col("_asof.known"), F.lit(False)).alias("member_known")))


# DuckDB statement of the replay rules with plain per-member windows.
MEMBER_STATES_SQL = f"""
ch AS (SELECT DISTINCT * FROM member_updates),
u AS (
  SELECT member_id, 'snapshot' AS op, CAST(1 AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS change_time,
         CAST(NULL AS BIGINT) AS change_id, TIMESTAMP '{SNAPSHOT_TIME}' AS start_at, email, country, tier,
         display_name, birth_year, marketing_opt_in, signup_time, 0 AS rk FROM members
  UNION ALL
  SELECT member_id, op, seq, change_time, change_id, change_time AS start_at, email, country, tier,
         NULL, NULL, NULL, change_time, 1 FROM ch),
e AS (
  SELECT *, coalesce(last_value(CASE WHEN op IN ('snapshot', 'insert') THEN true
                                     WHEN op = 'delete' THEN false END IGNORE NULLS)
            OVER (PARTITION BY member_id ORDER BY rk, seq, change_time NULLS FIRST, change_id NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ex
  FROM u WHERE member_id IS NOT NULL),
a AS (
  SELECT *, sum(CASE WHEN op IN ('snapshot', 'insert') THEN 1 ELSE 0 END)
            OVER (PARTITION BY member_id ORDER BY rk, seq, change_time NULLS FIRST, change_id NULLS FIRST
                  ROWS UNBOUNDED PRECEDING) AS gen
  FROM e WHERE op = 'snapshot' OR (op = 'insert' AND NOT ex) OR (op IN ('update', 'delete') AND ex)),
s AS (
  SELECT member_id, op, seq, change_time, change_id, start_at, rk,
    last_value(CASE WHEN op IN ('snapshot', 'insert') OR email IS NOT NULL THEN {{'v': email}} END IGNORE NULLS) OVER w AS s_email,
    last_value(CASE WHEN op IN ('snapshot', 'insert') OR country IS NOT NULL THEN {{'v': country}} END IGNORE NULLS) OVER w AS s_country,
    last_value(CASE WHEN op IN ('snapshot', 'insert') OR tier IS NOT NULL THEN {{'v': tier}} END IGNORE NULLS) OVER w AS s_tier,
    last_value(CASE WHEN op IN ('snapshot', 'insert') THEN {{'display_name': display_name, 'birth_year': birth_year,
        'marketing_opt_in': marketing_opt_in, 'signup_time': signup_time}} END IGNORE NULLS) OVER w AS prof
  FROM a
  WINDOW w AS (PARTITION BY member_id, gen ORDER BY rk, seq, change_time NULLS FIRST, change_id NULLS FIRST
               ROWS UNBOUNDED PRECEDING)),
states AS (
  SELECT member_id, op, seq, change_time, change_id, start_at, rk, s_email.v AS email, s_country.v AS country,
         s_tier.v AS tier, prof.display_name AS display_name, CAST(prof.birth_year AS INTEGER) AS birth_year,
         CAST(prof.marketing_opt_in AS BOOLEAN) AS marketing_opt_in, prof.signup_time AS signup_time
  FROM s)"""

APPLY_MEMBER_CHANGES_SQL = "WITH " + MEMBER_STATES_SQL + """
SELECT member_id, display_name, email, country, tier, birth_year, marketing_opt_in, signup_time,
       seq AS version, change_time AS updated_time
FROM states
QUALIFY row_number() OVER (PARTITION BY member_id
        ORDER BY rk DESC, seq DESC, change_time DESC NULLS LAST, change_id DESC NULLS LAST) = 1
    AND op <> 'delete'"""

MEMBER_HISTORY_VERSIONS_SQL = "WITH " + MEMBER_STATES_SQL + """
, n AS (
  SELECT *, lead(start_at) OVER (PARTITION BY member_id
        ORDER BY rk, seq, change_time NULLS FIRST, change_id NULLS FIRST) AS next_at
  FROM states)
SELECT member_id, seq AS version, email, country, tier, start_at AS valid_from, next_at AS valid_to,
       next_at IS NULL AS is_current
FROM n WHERE op <> 'delete'"""

PURCHASE_MEMBER_TIER_SQL = "WITH " + VALID_EVENTS_SQL + ", " + MEMBER_STATES_SQL + """
, m AS (
  SELECT member_id, CASE WHEN op = 'snapshot' THEN TIMESTAMP '0001-01-01' ELSE start_at END AS t,
         seq, CASE WHEN op <> 'delete' THEN tier END AS tier, op <> 'delete' AS known
  FROM (SELECT *, lead(start_at) OVER (PARTITION BY member_id ORDER BY rk, seq, change_time NULLS FIRST,
                                       change_id NULLS FIRST) AS next_at FROM states)
  WHERE next_at IS NULL OR next_at > start_at),
p AS (SELECT event_id, member_id, event_time FROM valid
      WHERE event_type = 'purchase' AND member_id IS NOT NULL),
best AS (
  SELECT p.event_id, p.member_id, p.event_time, m.tier, m.known,
         row_number() OVER (PARTITION BY p.event_id ORDER BY m.t DESC, m.seq DESC) AS r
  FROM p LEFT JOIN m ON m.member_id = p.member_id AND m.t <= p.event_time)
SELECT event_id, member_id, event_time, tier, coalesce(known, false) AS member_known
FROM best WHERE r = 1"""


# ------------------------------------------------------------ job entries --

def write_member_table(spark: SparkSession, members_path: str, updates_path: str,
                       out_path: str) -> str:
    """Merge the feed into the snapshot and write the result as the newest
    version of the member table at ``out_path`` (earlier versions are kept).
    The result depends only on the inputs, so a second run over the same
    feed changes nothing that readers see."""
    members = spark.read.schema(schema_of("members")).parquet(members_path)
    updates = spark.read.schema(schema_of("member_updates")).parquet(updates_path)
    write_version(apply_member_changes(members, updates), out_path)
    return out_path


def write_member_history(spark: SparkSession, members_path: str, updates_path: str,
                         out_path: str) -> str:
    """Write the full version history as the newest version at ``out_path``."""
    members = spark.read.schema(schema_of("members")).parquet(members_path)
    updates = spark.read.schema(schema_of("member_updates")).parquet(updates_path)
    write_version(member_history_versions(members, updates), out_path)
    return out_path


def apply_member_changes_job(spark: SparkSession, root: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "apply_member_changes"), "members")
    write_member_table(spark, f"{root}/members.parquet", f"{root}/member_updates.parquet", out)
    return read_latest(spark, out).select(*MEMBER_COLUMNS)


def member_history_versions_job(spark: SparkSession, root: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "member_history_versions"), "history")
    write_member_history(spark, f"{root}/members.parquet", f"{root}/member_updates.parquet", out)
    return read_latest(spark, out).select(*HISTORY_COLUMNS)


def duplicate_member_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_member_emails(Tables(spark, root).members)


def purchase_member_tier_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_member_tier(t.web_events, t.members, t.member_updates)


# Tier order used to call a change an upgrade or a downgrade.
TIER_RANK = {"free": 0, "plus": 1, "pro": 2}


def member_tier_changes_monthly(members: DataFrame, member_updates: DataFrame) -> DataFrame:
    """Tier changes between consecutive states of a member, per month of
    the change: from_tier, to_tier, direction (upgrade, downgrade, or
    other when a tier is unknown) and the number of changes.  A member
    deleted and inserted again starts afresh (no change is counted)."""
    states = applied_states(members, member_updates).filter(F.col("op") != "delete")
    prev = previous_row(states, ["member_id"], _change_order(), ["tier", "op"], prefix="_prev_")
    rank = F.create_map(*[x for k, v in TIER_RANK.items() for x in (F.lit(k), F.lit(v))])
    changed = prev.filter((F.col("op") == "update") & F.col("_prev_tier").isNotNull()
                          & ~F.col("tier").eqNullSafe(F.col("_prev_tier")))
    return (changed.groupBy(F.to_date(F.date_trunc("month", "change_time")).alias("month_start"),
                            F.col("_prev_tier").alias("from_tier"), F.col("tier").alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("n_changes"))
            .withColumn("direction", direction_of("from_tier", "to_tier", rank))
            .select("month_start", "from_tier", "to_tier", "direction", "n_changes"))


def direction_of(from_col: str, to_col: str, rank):
    """'upgrade' or 'downgrade' by tier rank, 'other' for an unknown tier."""
    a, b = rank[F.col(from_col)], rank[F.col(to_col)]
    return F.when(a.isNull() | b.isNull(), "other").when(b > a, "upgrade").otherwise("downgrade")


MEMBER_TIER_CHANGES_MONTHLY_SQL = "WITH " + MEMBER_STATES_SQL + """
, seqd AS (
  SELECT *, lag(tier) OVER w AS prev_tier, lag(op) OVER w AS prev_op
  FROM states WHERE op <> 'delete'
  WINDOW w AS (PARTITION BY member_id ORDER BY rk, seq, change_time NULLS FIRST, change_id NULLS FIRST)),
c AS (
  SELECT CAST(date_trunc('month', change_time) AS DATE) AS month_start, prev_tier AS from_tier,
         tier AS to_tier
  FROM seqd WHERE op = 'update' AND prev_tier IS NOT NULL AND tier IS DISTINCT FROM prev_tier),
r AS (SELECT * FROM (VALUES ('free', 0), ('plus', 1), ('pro', 2)) t(tier, rnk))
SELECT month_start, from_tier, to_tier,
       CASE WHEN fr.rnk IS NULL OR tr.rnk IS NULL THEN 'other'
            WHEN tr.rnk > fr.rnk THEN 'upgrade' ELSE 'downgrade' END AS direction,
       count(*) AS n_changes
FROM c LEFT JOIN r fr ON fr.tier = c.from_tier LEFT JOIN r tr ON tr.tier = c.to_tier
GROUP BY 1, 2, 3, 4"""


def member_tier_changes_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return member_tier_changes_monthly(t.members, t.member_updates)
