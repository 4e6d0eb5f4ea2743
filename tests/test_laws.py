"""Properties that must hold over whole tables, whatever the data."""

from pyspark.sql import functions as F

from outage_claims.functions import times as tm
from outage_claims.operators import match
from outage_claims.sources import tables
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")
ODD = tables_dir("odd")


def test_fraction_truncates_to_the_event_time(spark):
    for folder in (SF, ODD):
        t = tables.read_tickets(spark, folder)
        both = t.select(tm.event_time_frac(F.col("created")).alias("us"), tm.event_time(F.col("created")).alias("s"))
        bad = both.where(F.col("us").isNotNull() & ~F.date_trunc("second", F.col("us")).eqNullSafe(F.col("s")))
        assert bad.count() == 0


def test_display_text_reads_back(spark):
    for folder in (SF, ODD):
        t = tables.read_tickets(spark, folder)
        ts = tm.event_time(F.col("created"))
        back = t.select(ts.alias("ts"), tm.display_time_value(tm.display_text(ts)).alias("back"))
        assert back.where(~F.col("ts").eqNullSafe(F.col("back"))).count() == 0


def test_case_of_either_side_does_not_change_matches(spark):
    t = tables.read_tickets(spark, SF)
    c = tables.read_catalogue(spark, SF)
    key = ["sr_num", "incident_id", "asset_description", "matched"]
    plain = match.match_products(t, c).select(*key)
    lower_cat = c.select(F.lower("product").alias("product"))
    upper_assets = t.withColumn("asset_description", F.upper("asset_description"))
    for other in (match.match_products(t, lower_cat), match.match_products(upper_assets, c)):
        other = other.select("sr_num", "incident_id", F.lit(None).cast("string").alias("asset_description"), "matched")
        left = plain.withColumn("asset_description", F.lit(None).cast("string"))
        assert left.exceptAll(other).count() == 0 and other.exceptAll(left).count() == 0


def test_label_is_na_or_a_contained_catalogue_value(spark):
    for folder in (SF, ODD):
        t, c = tables.read_tickets(spark, folder), tables.read_catalogue(spark, folder)
        best = match.longest_product_match(t, c)
        names = c.where(F.col("product").isNotNull() & (F.col("product") != "")).select(
            F.col("product").alias("name")).distinct()
        labelled = best.where(F.col("product") != "NA")
        ok = labelled.join(F.broadcast(names), (labelled["product"] == names["name"])
                           & F.upper("asset_description").contains(F.upper("name")), "left_semi")
        assert ok.count() == labelled.count()
