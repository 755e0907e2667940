"""Properties: results do not depend on repeated decodes, order or partitioning; period rules
agree with plain-Python versions on generated labels."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from sheetfold.functions import period_of
from sheetfold.plans import agri, industry, total
from sheetfold.sources.tables import read_table
from tests import bruteforce
from tests.helpers import rows_of

LOAD = dt.datetime(2027, 1, 1)


def test_marts_ignore_copies_order_and_partitioning(spark, sf001):
    cells = read_table(spark, sf001, "sheet_cells")
    landed = read_table(spark, sf001, "landed_files")
    codes = read_table(spark, sf001, "series_codes")
    # extra copies of a third of the cells, as when a workbook is decoded twice, in scrambled order
    noisy = cells.unionByName(cells.where(F.xxhash64("file_id") % 3 == 0)).orderBy(F.rand(7)).repartition(13)
    for files_of, build in ((agri.agri_files, agri.agri_mart), (industry.industry_files, industry.industry_mart),
                            (total.total_files, total.total_mart)):
        files = files_of(landed)
        assert rows_of(build(noisy, files, codes, LOAD, 1)) == rows_of(build(cells, files, codes, LOAD, 1))


def _labels(n: int, seed: int = 11) -> list[str]:
    rnd = random.Random(seed)
    parts = ["01", "1", "12", "13", "00", "24", "2024", ".", "*", " ", "\xa0", "\t", "за", "январь", "Февраль", "МАЙ",
             "январь-март", "г.", "x", "9", "-"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 6))) for _ in range(n)]


def test_period_rules_match_python(spark):
    labels = sorted(set(_labels(2000)))
    df = spark.createDataFrame([(v,) for v in labels], "v string")
    got = df.select("v", *[period_of(F.col("v"), m).alias(m) for m in ("named", "prefix", "clean", "strict")]).collect()
    for r in got:
        m = re.match(r"([0-9]{2})\.([0-9]{2})(?![0-9])", r.v)
        prefix = bruteforce.month_end(2000 + int(m.group(2)), int(m.group(1))) if m else None
        assert r.named == bruteforce.named(r.v), r.v
        assert r.prefix == prefix, r.v
        assert r.clean == bruteforce.clean_mm_yy(r.v), r.v
        assert r.strict == bruteforce.strict_mm_yy(r.v), r.v
