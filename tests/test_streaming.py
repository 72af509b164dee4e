"""Streaming ingests stopped and restarted on the same checkpoint lose and repeat nothing."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from larder.sources import raw
from larder.streaming import orders_ingest, profile_ingest
from larder.streaming.orders_ingest import LANDED_ORDERS_SCHEMA
from tests.conftest import rows

# Documents and orders below are made up for the tests.
DOC_A = "a0:\n  customer_id: C1\n  name: Ann\n  zip_code: 01234\nb0:\n  customer_id: C2\n"
DOC_B = "c0:\n  customer_id: C3\n  phone_number: 555-0143x9\n"
BAD_1 = "k:\n\tname: tab\n"
BAD_2 = "k:\n  name: 'unclosed\n"


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_profile_ingest_resumes_without_repeats(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(landing, "a.yaml", DOC_A)
    _land(landing, "bad1.yaml", BAD_1)
    profile_ingest.start_profile_ingest(
        profile_ingest.yaml_file_stream(spark, landing), out, ckpt).awaitTermination()
    first = rows(profile_ingest.ingested_records(spark, out))
    assert len(first) == 2
    _land(landing, "b.yaml", DOC_B)
    _land(landing, "bad2.yaml", BAD_2)
    profile_ingest.start_profile_ingest(
        profile_ingest.yaml_file_stream(spark, landing, max_files_per_trigger=1),
        out, ckpt).awaitTermination()
    records = rows(profile_ingest.ingested_records(spark, out))
    assert sorted(r[8] for r in records) == ["C1", "C2", "C3"]
    by_id = {r[8]: r for r in records}
    assert by_id["C1"][-1] == "01234" and by_id["C3"][11] == "555-0143x9"
    bad = rows(profile_ingest.quarantined_documents(spark, out))
    assert sorted(os.path.basename(p) for p, _ in bad) == ["bad1.yaml", "bad2.yaml"]


def _order(order_id, customer, items, dish, total, day):
    return (order_id, customer, items, dish, None, None, None,
            None if total is None else Decimal(total), f"orders/2023-02-{day:02d}.csv",
            datetime(2023, 2, day, 12, 0))


def _land_orders(spark, folder, name, orders):
    spark.createDataFrame(orders, LANDED_ORDERS_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(folder, name))


def test_orders_ingest_resumes_and_drops_resent_copies(spark, tmp_path):
    landing = str(tmp_path / "landing")
    table, ckpt = str(tmp_path / "orders"), str(tmp_path / "ck")
    day1 = [_order(1, 0, 2, "Tiramisu", "150.00", 1), _order(1, 0, 2, "Tiramisu", "150.00", 1),
            _order(2, 5, None, None, None, 1)]
    _land_orders(spark, landing, "day1", day1)
    orders_ingest.start_orders_ingest(
        orders_ingest.order_table_stream(spark, os.path.join(landing, "*")), table, ckpt
    ).awaitTermination()
    day2 = [_order(1, 0, 2, "Tiramisu", "150.00", 2), _order(2, 5, None, None, None, 3),
            _order(1, 0, 3, "Tiramisu", "180.00", 2), _order(3, 7, 1, "tiramisu ", "99.00", 2)]
    _land_orders(spark, landing, "day2", day2)
    orders_ingest.start_orders_ingest(
        orders_ingest.order_table_stream(spark, os.path.join(landing, "*")), table, ckpt
    ).awaitTermination()
    got = sorted(rows(orders_ingest.read_order_store(spark, table)), key=str)
    expected = sorted({r[:8] for r in day1 + day2}, key=str)
    assert got == expected and len(got) == 4


def test_order_stream_reads_a_table_stored_as_file_or_folder(spark, sf_small, tmp_path):
    expected = raw.orders(spark, sf_small).count()
    raw.orders(spark, sf_small).repartition(3).write.parquet(raw.input_path(str(tmp_path / "in"), raw.ORDERS))
    for n, folder in enumerate((sf_small, str(tmp_path / "in"))):
        stream = orders_ingest.order_table_stream(spark, raw.stream_path(folder, raw.ORDERS))
        query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / f"state{n}"))
                 .trigger(availableNow=True).start(str(tmp_path / f"out{n}")))
        query.awaitTermination()
        assert spark.read.parquet(str(tmp_path / f"out{n}")).count() == expected
