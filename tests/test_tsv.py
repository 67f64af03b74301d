"""Tab-separated export and import keep every value."""

import datetime as dt
import unicodedata

from pulsecube.schemas import FEED_ACTIONS_SCHEMA
from pulsecube.sources.tables import read_feed_actions, table_path
from pulsecube.sources.tsv import read_tsv_with_names, write_tsv_with_names

from tests.helpers import assert_same_rows


def test_awkward_values_round_trip(spark, scratch):
    # Made-up rows whose strings hold every character the format escapes.
    t = dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
    nfc = unicodedata.normalize("NFC", "Türkiye")
    nfd = unicodedata.normalize("NFD", "Türkiye")
    rows = [
        (1, 10, "view", t, 1, 20, "a\tb", nfc, "ads"),
        (2, None, "", dt.datetime(2024, 1, 1), None, None, "line\nbreak\rreturn", nfd, None),
        (3, 11, "\\N", t, 0, -1, "back\\slash\\t", " Russia", "organic "),
        (4, 12, None, t, 2, 99, "x" * 5000, "", "\\"),
        (4, 12, None, t, 2, 99, "x" * 5000, "", "\\"),
        (5, 13, "like ", t, 1, 0, "\\\\\t\\n", "RUSSIA", "Ads"),
    ]
    df = spark.createDataFrame(rows, FEED_ACTIONS_SCHEMA)
    path = f"{scratch}/export.tsv"
    write_tsv_with_names(df.repartition(3), path)
    back = read_tsv_with_names(spark, path, FEED_ACTIONS_SCHEMA)
    assert back.schema == FEED_ACTIONS_SCHEMA
    assert_same_rows([tuple(r) for r in back.collect()], rows)
    first_lines = spark.read.text(path).collect()
    assert "user_id\tpost_id\taction\ttime\tgender\tage\tos\tcountry\tsource" in [r[0] for r in first_lines]


def test_table_round_trip(spark, odd_dir, scratch):
    feed = read_feed_actions(spark, table_path(odd_dir, "feed_actions"), raw=True)
    path = f"{scratch}/feed.tsv"
    write_tsv_with_names(feed, path)
    back = read_tsv_with_names(spark, path, FEED_ACTIONS_SCHEMA)
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_row_equal_to_header_is_kept(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
    rows = [("name", "value"), ("a", "b"), ("name", "value"), (None, "")]
    path = f"{scratch}/strings.tsv"
    write_tsv_with_names(spark.createDataFrame(rows, schema).repartition(2), path)
    back = read_tsv_with_names(spark, path, schema)
    assert_same_rows([tuple(r) for r in back.collect()], rows)
