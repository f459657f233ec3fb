"""CSV landings read by header name, numbered by line, typed like the staging tables."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest

from tillroll import schemas
from tillroll.plans import staging, untyped_staging
from tillroll.sinks.tables import Warehouse

ORDER_FIELDS = schemas.ORDER_EXTRACT.fields
ORDER_SCHEMA = schemas.ORDER_EXTRACT


def _write(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def _landing() -> str:
    root = tempfile.mkdtemp(prefix="run-")
    # An old file without status, columns in the documented order.
    _write(root, "increments/a1/20220502_user_order_log.csv",
           "id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount\n"
           "1,u1,2022-05-02 10:00:00,1,Town,7,Ann,Lee,3,cup,3.0,1.005\n"
           "2,u1,2022-05-02 11:00:00,1,Town,7,Ann,Lee,3,cup,1,2.00\n"
           "3,u2,2022-05-02 12:00:00,1,Town,8,Bo,Kim,3,cup,NA,4.00\n")
    # A newer file with status and a reordered header.
    _write(root, "increments/b2/20220503_user_order_log.csv",
           "uniq_id,status,id,payment_amount,quantity,item_name,item_id,last_name,first_name,customer_id,city_name,city_id,date_time\n"
           "u3,refunded,4,5.50,2,plate,4,Kim,Bo,8,Town,1,2022-05-03 09:00:00\n"
           "u4,,5,6.00,1,plate,4,Kim,Bo,8,Town,1,2022-05-03 10:00:00\n")
    return root


def test_file_checks_over_a_landing_folder(spark):
    from tillroll.quality.checks import files_arrived
    from tillroll.sources.landing import landed_by_extract

    root = _landing()
    _write(root, "landing/r/2022-05-03customer_research.csv", "id\n1\n")
    _write(root, "landing/s/2022-05-03user_activity_log.csv", "")
    names = ["customer_research", "user_order_log", "user_activity_log"]
    listing = landed_by_extract(spark, root, names)
    got = {r["table_name"]: r["arrived"] for r in files_arrived(spark, listing, date(2022, 5, 3)).collect()}
    assert got == {"customer_research": True, "user_order_log": True, "user_activity_log": True}
    got = {r["table_name"]: r["arrived"] for r in files_arrived(spark, listing, date(2022, 5, 2)).collect()}
    assert got == {"customer_research": False, "user_order_log": True, "user_activity_log": False}


def test_column_types_fit_all_values_of_all_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _write(root, "a/2022-01-01price_log.csv", 'whole,number,word,day,none\n3.0,1,7,2022-01-01 10:00:00,NA\n"12",2.5,8,,\n')
    _write(root, "b/2022-01-02price_log.csv", "day,word,number,extra\n2022-01-02 00:00:00,x,1e3,99999999999999999999\n")
    wh = Warehouse.fresh(spark, "t")
    got = {r[0]: tuple(r)[1:] for r in untyped_staging.stage_untyped(wh, root, "price_log").collect()}
    assert got == {
        "whole": ("bigint", 1, 2),
        "number": ("double", 2, 3),
        "word": ("string", 2, 3),
        "day": ("timestamp", 2, 2),
        "none": ("string", 1, 0),
        "extra": ("double", 1, 1),
    }
    rows = wh.read(wh.stg("price_log")).orderBy("number").collect()
    assert [(r["whole"], r["number"], r["word"], r["extra"]) for r in rows] == [
        (3, 1.0, "7", None),
        (12, 2.5, "8", None),
        (None, 1000.0, "x", 1e20),
    ]
