"""Catalog availability from listing and metadata snapshots.

A check is one listing time C. A table listed at C is available when its
metadata was fetched in [C, C + 15 minutes). Metadata rows are matched to
checks with an equi-join on a 15-minute bucket plus the exact range test:
each metadata row is offered to the bucket of the checks that could own it
(its own and the previous one), so the join never pairs a table's checks
with all of its metadata rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.columns import DEFAULT_AS_OF, days_between, ts_lit

TABLE = ["database_name", "table_name"]
WINDOW_MINUTES = 15


def _bucket(ts, minutes: int = WINDOW_MINUTES):
    return F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
                   / minutes).cast("long")


def listed_tables(catalog_listing: DataFrame) -> DataFrame:
    """Non-temporary listing rows, one per (check, table)."""
    return (catalog_listing.where(~F.col("is_temporary"))
            .select(*TABLE, "checked_at").dropDuplicates(["checked_at", *TABLE]))


def check_availability(catalog_listing: DataFrame, catalog_metadata: DataFrame,
                       window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Each listed (check, table) with ``available``: metadata fetched within the window."""
    listed = listed_tables(catalog_listing).withColumn("b", _bucket(F.col("checked_at"), window_minutes))
    meta = (catalog_metadata.select(*TABLE, F.col("checked_at").alias("m_at"))
            .withColumn("mb", _bucket(F.col("m_at"), window_minutes))
            .withColumn("b", F.explode(F.array(F.col("mb"), F.col("mb") - 1)))
            .drop("mb"))
    cond = [listed[c] == meta[c] for c in TABLE + ["b"]] + [
        meta["m_at"] >= listed["checked_at"],
        meta["m_at"] < F.timestamp_add("MINUTE", F.lit(window_minutes), listed["checked_at"]),
    ]
    hits = (listed.join(meta, cond, "left_semi").select(*TABLE, "checked_at")
            .withColumn("available", F.lit(True)))
    return (listed.drop("b").join(hits, TABLE + ["checked_at"], "left")
            .withColumn("available", F.coalesce("available", F.lit(False))))


def table_availability_history(catalog_listing: DataFrame, catalog_metadata: DataFrame) -> DataFrame:
    av = check_availability(catalog_listing, catalog_metadata)
    return (av.groupBy(*TABLE).agg(
                F.count(F.lit(1)).alias("checks_listed"),
                F.count(F.when(~F.col("available"), 1)).alias("checks_unavailable"),
                F.min("checked_at").alias("first_listed"), F.max("checked_at").alias("last_listed"))
            .withColumn("availability", (F.col("checks_listed") - F.col("checks_unavailable"))
                        / F.col("checks_listed")))


def table_outage_intervals(catalog_listing: DataFrame, catalog_metadata: DataFrame) -> DataFrame:
    """Maximal runs of consecutive listed checks at which a table was unavailable.

    Checks at which the table was not listed neither break nor extend a run:
    the island id counts the available checks before each row.
    """
    av = check_availability(catalog_listing, catalog_metadata)
    w = (Window.partitionBy(*TABLE).orderBy("checked_at")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (av.withColumn("island", F.sum(F.col("available").cast("int")).over(w))
            .where(~F.col("available"))
            .groupBy(*TABLE, "island")
            .agg(F.min("checked_at").alias("outage_start"), F.max("checked_at").alias("outage_end"),
                 F.count(F.lit(1)).alias("n_checks"))
            .drop("island"))


def dropped_tables(catalog_listing: DataFrame) -> DataFrame:
    """Tables listed at an earlier check but not at the latest one."""
    listed = listed_tables(catalog_listing)
    latest = catalog_listing.agg(F.max("checked_at")).scalar()
    return (listed.groupBy(*TABLE).agg(F.max("checked_at").alias("last_listed"))
            .where(F.col("last_listed") < latest))


def check_sequence(catalog_listing: DataFrame) -> DataFrame:
    """Distinct check times with the previous check (``prev_check``).

    One row per check, so the single ordered window stays tiny (a check
    every 15 minutes is ~35k rows a year).
    """
    checks = catalog_listing.select("checked_at").distinct()
    return checks.withColumn("prev_check", F.lag("checked_at").over(Window.orderBy("checked_at")))


def catalog_changes_between_checks(catalog_listing: DataFrame) -> DataFrame:
    """Tables added to or removed from the listing between consecutive checks."""
    listed = listed_tables(catalog_listing)
    seq = check_sequence(catalog_listing)
    nxt = seq.where(F.col("prev_check").isNotNull()).select(
        F.col("prev_check").alias("checked_at"), F.col("checked_at").alias("next_check"))
    # Each listing carried forward to the next check, keyed by that check.
    carried = listed.join(nxt, "checked_at").select(*TABLE, F.col("next_check").alias("checked_at"))
    added = (listed.join(seq.where(F.col("prev_check").isNotNull()).select("checked_at"), "checked_at",
                         "left_semi")
             .join(carried, TABLE + ["checked_at"], "left_anti").withColumn("change", F.lit("added")))
    removed = (carried.join(listed, TABLE + ["checked_at"], "left_anti")
               .withColumn("change", F.lit("removed")))
    return added.unionByName(removed).select("checked_at", *TABLE, "change")


def database_availability_summary(catalog_listing: DataFrame, catalog_metadata: DataFrame) -> DataFrame:
    av = check_availability(catalog_listing, catalog_metadata)
    return (av.groupBy("database_name", "checked_at")
            .agg(F.count(F.lit(1)).alias("listed"), F.count(F.when(F.col("available"), 1)).alias("available"))
            .withColumn("unavailable", F.col("listed") - F.col("available")))


def stale_tables(catalog_metadata: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Tables whose latest metadata shows no definition change for over ``days`` days."""
    now = ts_lit(as_of)
    w = Window.partitionBy(*TABLE).orderBy(F.col("checked_at").desc())
    latest = catalog_metadata.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return (latest.where(F.col("last_ddl_at").isNotNull()
                         & (F.col("last_ddl_at") < F.timestamp_add("DAY", F.lit(-days), now)))
            .select(*TABLE, "last_ddl_at", "table_type",
                    days_between("last_ddl_at", now).alias("days_since")))


def latest_check(catalog_listing: DataFrame, as_of=DEFAULT_AS_OF):
    """Scalar subquery: the greatest listing time not after ``as_of``."""
    return catalog_listing.where(F.col("checked_at") <= ts_lit(as_of)).agg(F.max("checked_at")).scalar()


def catalog_tables(catalog_listing: DataFrame, as_of=DEFAULT_AS_OF, databases=None) -> DataFrame:
    """Non-temporary tables of ``databases`` (default: all) at the latest check."""
    rows = catalog_listing.where((F.col("checked_at") == latest_check(catalog_listing, as_of))
                                 & ~F.col("is_temporary"))
    if databases is not None:
        rows = rows.where(F.col("database_name").isin(*databases))
    return rows.select(*TABLE)


def table_availability_report(catalog_listing: DataFrame, catalog_metadata: DataFrame,
                              as_of=DEFAULT_AS_OF, databases=None,
                              window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """AVAILABLE/UNAVAILABLE for every table listed at the latest check, stamped ``as_of``.

    Names are matched as two columns, never joined into one string, so
    (marts, finance_x) and (marts_finance, x) stay apart.
    """
    check = latest_check(catalog_listing, as_of)
    listed = catalog_listing.where(F.col("checked_at") == check)
    status = availability_status(catalog_tables(listed, as_of, databases).dropDuplicates(TABLE),
                                 catalog_metadata, check, window_minutes)
    return availability_rows(status, as_of)


def availability_status(listed: DataFrame, catalog_metadata: DataFrame, check, window_minutes: int = WINDOW_MINUTES):
    """AVAILABLE when the table's metadata was fetched in [check, check + window), else UNAVAILABLE.

    Metadata rows of tables not in ``listed`` give nothing.
    """
    fetched = (catalog_metadata.where((F.col("checked_at") >= check)
                                      & (F.col("checked_at") < F.timestamp_add("MINUTE", F.lit(window_minutes),
                                                                                check)))
               .select(*TABLE).distinct().withColumn("_hit", F.lit(True)))
    return (listed.join(fetched, TABLE, "left")
            .select(*TABLE, F.when(F.col("_hit"), "AVAILABLE").otherwise("UNAVAILABLE").alias("status")))


def availability_rows(status: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows: the status of each table stamped with the check time ``as_of``."""
    return status.select(*TABLE, "status", ts_lit(as_of).alias("timestamp"))


AVAILABILITY_SQL = """
WITH l AS (SELECT DISTINCT database_name, table_name, checked_at FROM catalog_listing WHERE NOT is_temporary)
, av AS (SELECT l.*, EXISTS (SELECT 1 FROM catalog_metadata m WHERE m.database_name = l.database_name
            AND m.table_name = l.table_name AND m.checked_at >= l.checked_at
            AND m.checked_at < l.checked_at + INTERVAL 15 MINUTE) AS available FROM l)
"""

TABLE_AVAILABILITY_HISTORY_SQL = AVAILABILITY_SQL + """
SELECT database_name, table_name, count(*) AS checks_listed,
       count(*) FILTER (WHERE NOT available) AS checks_unavailable,
       min(checked_at) AS first_listed, max(checked_at) AS last_listed,
       (count(*) FILTER (WHERE available))::DOUBLE / count(*) AS availability
FROM av GROUP BY 1, 2
"""

TABLE_OUTAGE_INTERVALS_SQL = AVAILABILITY_SQL + """
, i AS (SELECT *, sum(CASE WHEN available THEN 1 ELSE 0 END) OVER (PARTITION BY database_name, table_name
          ORDER BY checked_at ROWS UNBOUNDED PRECEDING) AS isl FROM av)
SELECT database_name, table_name, min(checked_at) AS outage_start, max(checked_at) AS outage_end,
       count(*) AS n_checks FROM i WHERE NOT available GROUP BY database_name, table_name, isl
"""

DROPPED_TABLES_SQL = """
SELECT database_name, table_name, max(checked_at) AS last_listed FROM catalog_listing
WHERE NOT is_temporary GROUP BY 1, 2
HAVING max(checked_at) < (SELECT max(checked_at) FROM catalog_listing)
"""

CATALOG_CHANGES_BETWEEN_CHECKS_SQL = """
WITH c AS (SELECT checked_at, lag(checked_at) OVER (ORDER BY checked_at) AS p
           FROM (SELECT DISTINCT checked_at FROM catalog_listing))
, l AS (SELECT DISTINCT database_name, table_name, checked_at FROM catalog_listing WHERE NOT is_temporary)
SELECT c.checked_at, x.database_name, x.table_name, 'added' AS change FROM c
JOIN l x ON x.checked_at = c.checked_at
WHERE c.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l y WHERE y.checked_at = c.p
      AND y.database_name = x.database_name AND y.table_name = x.table_name)
UNION ALL
SELECT c.checked_at, x.database_name, x.table_name, 'removed' FROM c
JOIN l x ON x.checked_at = c.p
WHERE NOT EXISTS (SELECT 1 FROM l y WHERE y.checked_at = c.checked_at
      AND y.database_name = x.database_name AND y.table_name = x.table_name)
"""

DATABASE_AVAILABILITY_SUMMARY_SQL = AVAILABILITY_SQL + """
SELECT database_name, checked_at, count(*) AS listed, count(*) FILTER (WHERE available) AS available,
       count(*) FILTER (WHERE NOT available) AS unavailable FROM av GROUP BY 1, 2
"""

STALE_TABLES_SQL = """
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY database_name, table_name
           ORDER BY checked_at DESC) AS r FROM catalog_metadata) WHERE r = 1)
SELECT database_name, table_name, last_ddl_at, table_type,
       (epoch_us(TIMESTAMP '2026-04-12 12:00:00') - epoch_us(last_ddl_at)) / 86400000000.0 AS days_since
FROM m WHERE last_ddl_at IS NOT NULL AND last_ddl_at < TIMESTAMP '2026-03-13 12:00:00'
"""

CATALOG_TABLES_SQL = """
SELECT database_name, table_name FROM catalog_listing WHERE NOT is_temporary
AND checked_at = (SELECT max(checked_at) FROM catalog_listing WHERE checked_at <= TIMESTAMP '2026-04-12 12:00:00')
"""

TABLE_AVAILABILITY_REPORT_SQL = """
WITH c AS (SELECT max(checked_at) AS l FROM catalog_listing WHERE checked_at <= TIMESTAMP '2026-04-12 12:00:00')
SELECT DISTINCT x.database_name, x.table_name,
       CASE WHEN EXISTS (SELECT 1 FROM catalog_metadata m WHERE m.database_name = x.database_name
              AND m.table_name = x.table_name AND m.checked_at >= c.l
              AND m.checked_at < c.l + INTERVAL 15 MINUTE) THEN 'AVAILABLE' ELSE 'UNAVAILABLE' END AS status,
       TIMESTAMP '2026-04-12 12:00:00' AS timestamp
FROM catalog_listing x, c WHERE x.checked_at = c.l AND NOT x.is_temporary
"""
