"""Gapless ranks from a distributed sort equal a plain Python sort."""

import random

from pyspark.sql import functions as F

from ledgerline.functions.ranking import sorted_rank


def test_sorted_rank_matches_python(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["g1", "g2", None]), rng.choice([None, "b", "a", "Ä", "z"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, grp string, name string").repartition(7)
    ranked = sorted_rank(df, [F.col("name").asc_nulls_first(), F.col("id").asc()], partition_by=["grp"], name="r")
    got = {r["id"]: r["r"] for r in ranked.collect()}
    for g in ["g1", "g2", None]:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is not None, (r[2] or "").encode("utf-8"), r[0]))
        assert [got[r[0]] for r in members] == list(range(1, len(members) + 1))
