"""Entity documents, JSON text columns and lake objects."""

import datetime as dt

from tickbar.sources.entities import json_columns, load_entities
from tickbar.sources.lake import export_objects, object_key


# Documents below are made up for the tests; some are deliberately broken JSON.
def test_load_entities(spark):
    docs = [
        (1, "asset", '{"id": "x", "source": "s", "name": " N ", "ticker": "t", "type": "stock", "_note": 1, "extra": 2, "listed_datetime": ""}'),
        (2, "asset", '{"id": "x", "source": "s", "name": "n", "ticker": "t", "type": "stock", "created_datetime": "2023-13-01"}'),
        (3, "asset", '{"id": "x", "source": "s", "name": "n", "ticker": "t"}'),
        (4, "index", '{"id": "i", "name": "n", "source": "s", "description": null}'),
        (5, "theme", '{"id": "i", "name": "n"'),
        (6, "sector", '[1, 2]'),
        (7, "ohlcv", '{"open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 10}'),
        (8, "account", '{"id": "a", "number": "1", "source": "s", "name": "n", "opened_datetime": "2025-12-08T02:54:52+09:00"}'),
        (9, "account", '{"id": "a", "number": "1", "source": "s", "name": "n", "opened_datetime": 5}'),
    ]
    df = spark.createDataFrame([(i, t, f"entities/{i}.json", b) for i, t, b in docs], "doc_id bigint, entity_type string, path string, body string")
    got = {r["doc_id"]: r for r in load_entities(df).collect()}
    assert got[1]["loaded"] and got[1]["name"] == " N " and got[1]["description"] == ""
    assert got[2]["reason"] == "bad_datetime"
    assert got[3]["reason"] == "missing_key" and got[3]["id"] is None
    assert got[4]["loaded"] and got[4]["description"] is None
    assert got[5]["reason"] == "invalid_json"
    assert got[6]["reason"] == "not_object"
    assert got[7]["loaded"] and got[7]["id"] is None and got[7]["description"] is None
    assert got[8]["loaded"]
    assert got[9]["reason"] == "bad_datetime"


def test_json_columns(spark):
    rows = [(1, '{"a":1, "b": [1], "a": 3}'), (2, "{bad"), (3, "plain"), (4, "[1, 2, 3]"), (5, ' {"a":1}')]
    df = spark.createDataFrame(rows, "doc_id bigint, body string")
    got = {r["doc_id"]: (r["decoded"], r["json_type"], r["n_items"]) for r in json_columns(df).collect()}
    assert got == {1: (True, "object", 2), 2: (False, None, None), 3: (False, None, None),
                   4: (True, "array", 3), 5: (False, None, None)}


def test_export_objects_round_trip(spark, tmp_path):
    t = dt.datetime(2024, 1, 2, 9, 5, 0, 123456)
    rows = [("STOCK", "005930", t, 1.5, None, 0.1 + 0.2, 2.0, 7, t.date(), 9, t)] * 2
    schema = ("asset_type string, asset_code string, market_time timestamp_ntz, open_price double, high_price double, "
              "low_price double, close_price double, volume bigint, partition_date date, partition_hour int, created_at timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    back = export_objects(spark, df, str(tmp_path), "/lake/bronze/", "/bar_history/")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert object_key("/lake/bronze/", "/bar_history/") == "lake/bronze/bar_history"
    assert (tmp_path / "lake" / "bronze" / "bar_history").is_dir()
