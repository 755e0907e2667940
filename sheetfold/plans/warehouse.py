"""Jobs over the warehouse marts already loaded (``mart_loads``).

Each package re-inserts a whole mart, so most questions are per (mart, package_id). Load
retries can repeat rows; repeated rows are exact copies and are collapsed before counting.
Grouping is always by series key or package, never by mart alone, so a mart holding most
rows is still spread over many tasks; the per-mart maxima are tiny aggregates broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import nan_to_null, round2, sum_exact
from sheetfold.operators.changes import differs

MARTS = ("agri", "industry", "total")
SERIES_KEY = ["mart", "type", "period", "period_type"]
ROW_KEY = ["mart", "package_id", "type", "period", "period_type"]
LOAD_COLUMNS = ["mart", "load_date", "package_id", "type", "type_description", "period", "period_type", "amount",
                "rate_percentage"]
TOLERANCE = 0.005


def clean_loads(loads: DataFrame) -> DataFrame:
    """Rows once per (mart, package, key), NaN rates and amounts as null, load_date as local time."""
    return loads.dropDuplicates(ROW_KEY).select(
        "mart", F.col("load_date").cast("timestamp_ntz").alias("load_date"), "package_id", "type",
        "type_description", "period", "period_type", nan_to_null(F.col("amount")).alias("amount"),
        nan_to_null(F.col("rate_percentage")).alias("rate_percentage"),
    )


def next_package_ids(loads: DataFrame) -> DataFrame:
    """``mart, next_package_id``: highest package id plus one, 1 for an empty mart; always three rows."""
    spark = loads.sparkSession
    marts = spark.createDataFrame([(m,) for m in MARTS], "mart string")
    top = loads.groupBy("mart").agg(F.max("package_id").alias("top"))
    return marts.join(F.broadcast(top), "mart", "left").select(
        "mart", (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("bigint").alias("next_package_id")
    )


def latest_package_rows(loads: DataFrame) -> DataFrame:
    """Current contents of each mart: rows of its highest package, each once."""
    top = loads.groupBy("mart").agg(F.max("package_id").alias("package_id"))
    return clean_loads(loads.join(F.broadcast(top), ["mart", "package_id"], "left_semi")).select(
        "mart", "package_id", "load_date", "type", "type_description", "period", "period_type", "amount",
        "rate_percentage",
    )


def latest_values_by_key(loads: DataFrame) -> DataFrame:
    """For every series key ever loaded, its row from the highest package carrying it."""
    rows = clean_loads(loads)
    kept = rows.groupBy(*SERIES_KEY).agg(
        F.max_by(F.struct("package_id", "type_description", "amount", "rate_percentage"), F.col("package_id")).alias("k")
    )
    return kept.select(*SERIES_KEY, "k.package_id", "k.type_description", "k.amount", "k.rate_percentage")


def load_duplicate_cleanup(loads: DataFrame) -> DataFrame:
    """``mart_loads`` with repeated rows kept once (NaN equals NaN and null equals null)."""
    return loads.select(*LOAD_COLUMNS).withColumn("load_date", F.col("load_date").cast("timestamp_ntz")).dropDuplicates()


def load_metrics(loads: DataFrame) -> DataFrame:
    """Row counts, repeats, month and year keys, missing rates and period range per package."""
    distinct_rows = loads.groupBy(*LOAD_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    key = F.struct("type", "period", "period_type")
    null_rate = (F.col("mart") == "total") & (F.col("type") != 1) & (
        F.col("rate_percentage").isNull() | F.isnan("rate_percentage")
    )
    return distinct_rows.groupBy("mart", "package_id").agg(
        F.max(F.col("load_date").cast("timestamp_ntz")).alias("load_date"),
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count_distinct(key).alias("n_keys"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.count_distinct(F.when(F.col("period_type") == "month", key)).alias("n_month"),
        F.count_distinct(F.when(F.col("period_type") == "year", key)).alias("n_year"),
        F.count_distinct(F.when(null_rate, key)).alias("n_null_rate"),
        F.min(F.when(F.col("period_type") == "month", F.col("period"))).alias("first_period"),
        F.max(F.when(F.col("period_type") == "month", F.col("period"))).alias("last_period"),
    )


def missing_month_audit(loads: DataFrame) -> DataFrame:
    """Month ends missing inside each series of a package, between its first and last month."""
    months = clean_loads(loads).where(F.col("period_type") == "month")
    span = months.groupBy("mart", "package_id", "type").agg(
        F.trunc(F.min("period"), "month").alias("lo"), F.trunc(F.max("period"), "month").alias("hi")
    )
    every = span.select(
        "mart", "package_id", "type",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("first_day"),
    ).select("mart", "package_id", "type", F.last_day("first_day").alias("period"))
    return every.join(months.select("mart", "package_id", "type", "period"), ["mart", "package_id", "type", "period"],
                      "left_anti").select("mart", "package_id", F.col("type").alias("TYPE"), F.col("period").alias("PERIOD"))


def complete_year_rollup(loads: DataFrame) -> DataFrame:
    """Year sums from month rows of agri and industry packages, for years with 12 distinct months."""
    months = clean_loads(loads).where((F.col("period_type") == "month") & F.col("mart").isin("agri", "industry"))
    total = sum_exact(F.col("amount"))
    out = months.groupBy("mart", "package_id", "type", F.year("period").alias("y")).agg(
        F.when(F.first("mart") == "agri", round2(total)).otherwise(total).alias("amount"),
        F.count_distinct(F.month("period")).alias("n"),
    )
    return out.where(F.col("n") == 12).select(
        "mart", "package_id", F.col("type").alias("TYPE"), F.make_date("y", F.lit(12), F.lit(31)).alias("PERIOD"),
        "amount",
    )


def _within(a, b):
    diff = F.abs(a.cast("decimal(38,8)") - b.cast("decimal(38,8)"))
    return diff <= F.lit(TOLERANCE).cast("decimal(38,8)")


def year_row_audit(loads: DataFrame) -> DataFrame:
    """Stored year rows against recomputed complete-year sums: ok, mismatch, missing or unexpected."""
    stored = clean_loads(loads).where((F.col("period_type") == "year") & F.col("mart").isin("agri", "industry")).select(
        "mart", "package_id", F.col("type").alias("TYPE"), F.col("period").alias("PERIOD"), F.col("amount").alias("stored")
    )
    computed = complete_year_rollup(loads).withColumnRenamed("amount", "computed")
    both = stored.withColumn("has_stored", F.lit(True)).join(
        computed.withColumn("has_computed", F.lit(True)), ["mart", "package_id", "TYPE", "PERIOD"], "full"
    )
    has_s, has_c = F.col("has_stored").isNotNull(), F.col("has_computed").isNotNull()
    status = (
        F.when(has_s & has_c & _within(F.col("stored"), F.col("computed")), F.lit("ok"))
        .when(has_s & has_c, F.lit("mismatch"))
        .when(has_c, F.lit("missing"))
        .otherwise(F.lit("unexpected"))
    )
    return both.select("mart", "package_id", "TYPE", "PERIOD", "stored", "computed", status.alias("status"))


def total_row_audit(loads: DataFrame) -> DataFrame:
    """Each month's type-1 total against the sum of its parts, for agri and total packages."""
    months = clean_loads(loads).where((F.col("period_type") == "month") & F.col("mart").isin("agri", "total"))
    t = F.col("type")
    per = months.groupBy("mart", "package_id", F.col("period").alias("PERIOD")).agg(
        F.max(F.when(t == 1, F.lit(True))).alias("has_total"),
        F.max(F.when(t == 1, F.col("amount"))).alias("stored"),
        sum_exact(F.when(t.between(2, 7), F.col("amount"))).alias("agri_parts"),
        F.max(F.when(t == 2, F.col("amount"))).alias("t2"),
        F.max(F.when(t == 3, F.col("amount"))).alias("t3"),
    ).where(F.col("has_total"))
    exact_sum = (F.col("t2").cast("decimal(38,8)") + F.col("t3").cast("decimal(38,8)")).cast("double")
    expected = F.when(F.col("mart") == "agri", round2(F.col("agri_parts"))).otherwise(exact_sum)
    out = per.withColumn("expected", expected)
    status = (
        F.when(F.col("expected").isNull(), F.lit("no_parts"))
        .when(F.col("stored").isNotNull() & _within(F.col("stored"), F.col("expected")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select("mart", "package_id", "PERIOD", "stored", "expected", status.alias("status"))


def package_revisions(loads: DataFrame) -> DataFrame:
    """Rows each package adds (``new``) or revises (``changed``) against the mart's previous package."""
    rows = clean_loads(loads)
    packages = rows.select("mart", "package_id").distinct()
    prev = packages.withColumn(
        "prev_package_id", F.lag("package_id").over(Window.partitionBy("mart").orderBy("package_id"))
    ).where(F.col("prev_package_id").isNotNull())
    cur = rows.join(prev, ["mart", "package_id"])
    old = rows.select(
        "mart", F.col("package_id").alias("prev_package_id"), "type", "period", "period_type",
        F.col("amount").alias("old_amount"), F.col("rate_percentage").alias("old_rate"), F.lit(True).alias("seen"),
    )
    joined = cur.join(old, ["mart", "prev_package_id", "type", "period", "period_type"], "left")
    change = (
        F.when(F.col("seen").isNull(), F.lit("new"))
        .when(differs(F.col("amount"), F.col("old_amount")) | differs(F.col("rate_percentage"), F.col("old_rate")),
              F.lit("changed"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "mart", "package_id", "prev_package_id", "type", "period", "period_type", "amount", "rate_percentage", "change"
    )


def row_faults(loads: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies ``n`` and the ``faults`` found in them."""
    known = codes.select("mart", "type").distinct().withColumn("known", F.lit(True))
    rows = loads.groupBy(*LOAD_COLUMNS).agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(known), ["mart", "type"], "left")
    p = F.col("period")
    checks = {
        "unknown_type": F.col("known").isNull(),
        "not_month_end": p != F.last_day(p),
        "bad_year_row": (F.col("period_type") == "year")
        & ((F.month(p) != 12) | (F.dayofmonth(p) != 31) | (F.col("mart") == "total")),
        "bad_period_type": ~F.coalesce(F.col("period_type").isin("month", "year"), F.lit(False)),
        "nan_amount": F.isnan("amount"),
        "nan_rate": F.isnan("rate_percentage"),
        "repeated": F.col("n") > 1,
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks.items()]), lambda x: x.isNotNull()
    )
    return rows.select(*LOAD_COLUMNS, F.col("n").cast("bigint").alias("n"), reasons.alias("faults"))


def load_validation(loads: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows breaking a mart constraint, one per distinct row and reason, with its number of copies."""
    named = F.array_distinct(F.transform("faults", lambda x: F.when(x.startswith("nan_"), "nan_value").otherwise(x)))
    rows = row_faults(loads, codes).select("mart", "package_id", "type", "period", "period_type", "n", F.explode(named).alias("reason"))
    return rows.select(
        "mart", "package_id", "type", "period", "period_type", "reason", F.col("n").cast("bigint").alias("n")
    )


# SQL statements of the same results over the stored tables, used to check the jobs.

NEXT_PACKAGE_IDS_SQL = """
SELECT m.mart, CAST(COALESCE(MAX(l.package_id), 0) + 1 AS BIGINT) AS next_package_id
FROM (VALUES ('agri'), ('industry'), ('total')) AS m(mart)
LEFT JOIN mart_loads l ON l.mart = m.mart
GROUP BY m.mart
"""

LATEST_PACKAGE_ROWS_SQL = """
SELECT DISTINCT ON (l.mart, l.type, l.period, l.period_type)
       l.mart, l.package_id, CAST(l.load_date AS TIMESTAMP) AS load_date, l.type, l.type_description,
       l.period, l.period_type,
       CASE WHEN isnan(l.amount) THEN NULL ELSE l.amount END AS amount,
       CASE WHEN isnan(l.rate_percentage) THEN NULL ELSE l.rate_percentage END AS rate_percentage
FROM mart_loads l
JOIN (SELECT mart, MAX(package_id) AS top FROM mart_loads GROUP BY mart) m
  ON l.mart = m.mart AND l.package_id = m.top
"""

COMPLETE_YEAR_ROLLUP_SQL = """
WITH m AS (
  SELECT DISTINCT ON (mart, package_id, type, period) mart, package_id, type, period, amount
  FROM mart_loads WHERE period_type = 'month' AND mart IN ('agri', 'industry')
)
SELECT mart, package_id, type AS "TYPE", make_date(year(period), 12, 31) AS "PERIOD",
       CAST(CASE WHEN mart = 'agri' THEN round(SUM(CAST(amount AS DECIMAL(38, 8))), 2)
                 ELSE SUM(CAST(amount AS DECIMAL(38, 8))) END AS DOUBLE) AS amount
FROM m
GROUP BY mart, package_id, type, year(period)
HAVING COUNT(DISTINCT month(period)) = 12
"""

MISSING_MONTH_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT mart, package_id, type, period FROM mart_loads WHERE period_type = 'month'),
s AS (
  SELECT mart, package_id, type, date_trunc('month', MIN(period)) AS lo, date_trunc('month', MAX(period)) AS hi
  FROM m GROUP BY mart, package_id, type
),
g AS (
  SELECT mart, package_id, type, last_day(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE)) AS period
  FROM s
)
SELECT g.mart, g.package_id, g.type AS "TYPE", g.period AS "PERIOD"
FROM g LEFT JOIN m ON m.mart = g.mart AND m.package_id = g.package_id AND m.type = g.type AND m.period = g.period
WHERE m.mart IS NULL
"""

LOAD_METRICS_SQL = """
WITH d AS (
  SELECT mart, load_date, package_id, type, type_description, period, period_type, amount, rate_percentage,
         COUNT(*) AS c
  FROM mart_loads
  GROUP BY mart, load_date, package_id, type, type_description, period, period_type, amount, rate_percentage
)
SELECT mart, package_id, CAST(MAX(load_date) AS TIMESTAMP) AS load_date,
       CAST(SUM(c) AS BIGINT) AS n_rows,
       COUNT(DISTINCT (type, period, period_type)) AS n_keys,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS n_repeated,
       COUNT(DISTINCT CASE WHEN period_type = 'month' THEN (type, period, period_type) END) AS n_month,
       COUNT(DISTINCT CASE WHEN period_type = 'year' THEN (type, period, period_type) END) AS n_year,
       COUNT(DISTINCT CASE WHEN mart = 'total' AND type <> 1
                            AND (rate_percentage IS NULL OR isnan(rate_percentage))
                           THEN (type, period, period_type) END) AS n_null_rate,
       MIN(CASE WHEN period_type = 'month' THEN period END) AS first_period,
       MAX(CASE WHEN period_type = 'month' THEN period END) AS last_period
FROM d
GROUP BY mart, package_id
"""

LATEST_VALUES_BY_KEY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY mart, type, period, period_type ORDER BY package_id DESC) AS rn
  FROM mart_loads
)
SELECT mart, type, period, period_type, package_id, type_description,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       CASE WHEN isnan(rate_percentage) THEN NULL ELSE rate_percentage END AS rate_percentage
FROM r WHERE rn = 1
"""

LOAD_DUPLICATE_CLEANUP_SQL = """
SELECT DISTINCT mart, CAST(load_date AS TIMESTAMP) AS load_date, package_id, type, type_description, period,
       period_type, amount, rate_percentage
FROM mart_loads
"""

PACKAGE_REVISIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (mart, package_id, type, period, period_type)
         mart, package_id, type, period, period_type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         CASE WHEN isnan(rate_percentage) THEN NULL ELSE rate_percentage END AS rate_percentage
  FROM mart_loads
),
p AS (
  SELECT mart, package_id, lag(package_id) OVER (PARTITION BY mart ORDER BY package_id) AS prev_package_id
  FROM (SELECT DISTINCT mart, package_id FROM r)
)
SELECT c.mart, c.package_id, p.prev_package_id, c.type, c.period, c.period_type, c.amount, c.rate_percentage,
       CASE WHEN o.mart IS NULL THEN 'new' ELSE 'changed' END AS change
FROM r c
JOIN p ON p.mart = c.mart AND p.package_id = c.package_id AND p.prev_package_id IS NOT NULL
LEFT JOIN r o ON o.mart = c.mart AND o.package_id = p.prev_package_id AND o.type = c.type
             AND o.period = c.period AND o.period_type = c.period_type
WHERE o.mart IS NULL
   OR round(c.amount, 2) IS DISTINCT FROM round(o.amount, 2)
   OR round(c.rate_percentage, 2) IS DISTINCT FROM round(o.rate_percentage, 2)
"""

YEAR_ROW_AUDIT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (mart, package_id, type, period, period_type) mart, package_id, type, period, period_type, amount
  FROM mart_loads WHERE mart IN ('agri', 'industry')
),
computed AS (
  SELECT mart, package_id, type, make_date(year(period), 12, 31) AS period,
         CAST(CASE WHEN mart = 'agri' THEN round(SUM(CAST(amount AS DECIMAL(38, 8))), 2)
                   ELSE SUM(CAST(amount AS DECIMAL(38, 8))) END AS DOUBLE) AS computed
  FROM r WHERE period_type = 'month'
  GROUP BY mart, package_id, type, year(period)
  HAVING COUNT(DISTINCT month(period)) = 12
),
stored AS (SELECT mart, package_id, type, period, amount AS stored FROM r WHERE period_type = 'year')
SELECT COALESCE(s.mart, c.mart) AS mart, COALESCE(s.package_id, c.package_id) AS package_id,
       COALESCE(s.type, c.type) AS "TYPE", COALESCE(s.period, c.period) AS "PERIOD", s.stored, c.computed,
       CASE WHEN s.stored IS NOT NULL AND c.computed IS NOT NULL
                 AND abs(CAST(s.stored AS DECIMAL(38, 8)) - CAST(c.computed AS DECIMAL(38, 8))) <= 0.005 THEN 'ok'
            WHEN s.stored IS NOT NULL AND c.computed IS NOT NULL THEN 'mismatch'
            WHEN c.computed IS NOT NULL THEN 'missing'
            ELSE 'unexpected' END AS status
FROM stored s FULL OUTER JOIN computed c
  ON s.mart = c.mart AND s.package_id = c.package_id AND s.type = c.type AND s.period = c.period
"""
