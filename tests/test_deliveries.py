"""Export files that arrive in parts, again, changed, or with other columns. All rows are made up."""

import os

import pytest

from marketlake import schemas
from marketlake.sources import csv, deliveries
from marketlake.sources.store import TableStore
from marketlake.streaming import file_ingest

from .builders import at

SELLERS = [schemas.SELLERS]
HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing files" / "sellers_raw"
    folder.mkdir(parents=True)

    def land(name, text):
        (folder / name).write_text(text, newline="")
        os.utime(folder / name, ns=(0, len(list(folder.iterdir())) * 10**9 + hash(text) % 10**9))

    land.root = str(folder.parent)
    return land


@pytest.fixture()
def calendar(spark):
    return spark.createDataFrame([("sellers_raw", "monday", at(0)), ("sellers_raw", "tuesday", at(1))], "table_name string, _batch_id string, _ingested_at timestamp")


def stored(store, *columns):
    rows = store.read("raw/sellers_raw").select("_batch_id", *(columns or schemas.SELLERS.columns)).collect()
    return sorted(map(tuple, rows), key=str)


def test_a_stream_keeps_all_files_of_a_load(spark, warehouse, tmp_path, landing, calendar):
    store = TableStore(spark, warehouse)
    landing("monday.csv", HEADER + '"a","1","x, ""y""\r\nz",""\n')
    file_ingest.ingest_available(spark, landing.root, calendar, store, f"{tmp_path}/checkpoint", SELLERS)
    landing("monday.late.csv", HEADER + '"b",,"x","SP"\n')
    for _ in range(2):
        file_ingest.ingest_available(spark, landing.root, calendar, store, f"{tmp_path}/checkpoint", SELLERS)
    expected = [("monday", "a", "1", 'x, "y"\r\nz', ""), ("monday", "b", None, "x", "SP")]
    assert stored(store) == expected
    assert [tuple(r) for r in file_ingest.loaded_counts(store, SELLERS).collect()] == [("sellers_raw", "monday", 2)]
    csv.load_entity(spark, landing.root, calendar.where("_batch_id = 'monday'"), store, "sellers")
    assert stored(store) == expected
    with pytest.raises(FileNotFoundError, match="tuesday"):
        csv.load_entity(spark, landing.root, calendar, store, "sellers")


def test_only_changed_files_are_loaded_again(spark, warehouse, landing, calendar):
    store = TableStore(spark, warehouse)

    def load():
        return deliveries.load_new_files(spark, landing.root, calendar, store, SELLERS)

    landing("monday.csv", HEADER + '"a","1","x","SP"\n')
    landing("monday+2.part.csv", HEADER + '"b","2","x","SP"\n')
    landing("tuesday.csv", HEADER + '"c","3","x","SP"\n')
    assert load() == 3 and load() == 0
    tags = {r["_src_key"]: r["_src_etag"] for r in deliveries.loaded_files(store, SELLERS).collect()}
    landing("monday.csv", HEADER + '"a","1","x","SP"\n')  # written anew with the same bytes
    landing("tuesday.csv", HEADER + '"c","3","x","RJ"\n"d","4","x","SP"\n')
    assert load() == 1 and load() == 0
    assert stored(store, "seller_id", "seller_state") == [("monday", "a", "SP"), ("monday+2", "b", "SP"), ("tuesday", "c", "RJ"), ("tuesday", "d", "SP")]
    after = {r["_src_key"].rpartition("/")[2]: r for r in deliveries.loaded_files(store, SELLERS).collect()}
    assert {name: (r["rows"], r["loads"]) for name, r in after.items()} == {"monday.csv": (1, 1), "monday+2.part.csv": (1, 1), "tuesday.csv": (2, 2)}
    assert [name for name, r in after.items() if tags[r["_src_key"]] != r["_src_etag"]] == ["tuesday.csv"]


@pytest.mark.parametrize("order", [("monday", "tuesday"), ("tuesday", "monday"), ("both",)])
def test_values_reach_the_column_that_the_header_names(spark, warehouse, landing, calendar, order):
    store = TableStore(spark, warehouse)
    files = {"monday": HEADER + '"a","1","x","SP"\n', "tuesday": 'seller_city,seller_zip_code_prefix,seller_id,channel\r\n"y",,"b","web"\r\n'}
    for step in order:
        for name, text in files.items():
            if step in (name, "both"):
                landing(f"{name}.csv", text)
        deliveries.load_new_files(spark, landing.root, calendar, store, SELLERS)
    assert stored(store, *schemas.SELLERS.columns, "channel") == [("monday", "a", "1", "x", "SP", None), ("tuesday", "b", None, "y", None, "web")]
    fill = {r["column_name"]: (r["rows"], r["filled"], r["distinct_values"]) for r in deliveries.column_fill(store, SELLERS).collect()}
    assert fill == {"seller_id": (2, 2, 2), "seller_zip_code_prefix": (2, 1, 1), "seller_city": (2, 2, 2), "seller_state": (2, 1, 1), "channel": (2, 1, 1)}
    changed = [(r["_batch_id"], r["missing"], r["added"], r["reordered"]) for r in deliveries.changed_layouts(store).collect()]
    assert changed == [("tuesday", ["seller_state"], ["channel"], True)]
