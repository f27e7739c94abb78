"""Every stage compares whole texts; hot groups, nulls and repeated rows keep one row each."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.sqlcheck import assert_same, duck
from vitalframe.llm import exact_dedup

SCHEMA = "doc_id long, text string, lang string, payload string"
ROWS = [(1, "a", "en", "p"), (2, "a", "fr", "q"), (3, None, None, "r"), (4, "", "en", None), (5, "A", "en", "s"),
        (6, "a ", "en", "t"), (7, "long " * 20_000, "en", "u"), (8, "long " * 20_000, "de", "v"),
        (None, "only", "en", "w"), (9, "twice", "en", "x"), (9, "twice", "en", "x")]
ROWS += [(i, "hot", "en", "y") for i in range(100, 400)]


def test_groups_equal_brute_force(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[text or ""].append(doc_id)
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(7)
    result = exact_dedup.duplicate_groups(docs.withColumn("digest", F.lit(1)), salts=3).collect()
    want = sorted((str(d), str(max(g, key=lambda x: x or -1)), len(g)) for g in groups.values() for d in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in result) == want


def test_distinct_texts_keeps_whole_rows_once(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    kept = exact_dedup.distinct_texts(docs, salts=3)
    assert kept.columns == docs.columns
    rows = [tuple(r) for r in kept.collect()]
    assert set(rows) <= set(ROWS)
    assert len(rows) == len({r[1] or "" for r in ROWS}) == len({r[1] or "" for r in rows})
    assert (4, "", "en", None) in rows and (399, "hot", "en", "y") in rows


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(docs).count() == exact_dedup.distinct_texts(docs).count() == 0


def test_reference_sql(spark, sf001):
    assert_same(exact_dedup.exact_duplicates(spark, sf001), duck(sf001), exact_dedup.EXACT_DUPLICATES_SQL)
