"""Small raw extracts built in the tests, written as Parquet folders.

Every name, id, price and date here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adlift import schemas

D = Decimal


def shopper(cid, age=30, gender="F", region="North", tier="Gold", signup=dt.date(2022, 1, 1), opt_in=True):
    return (cid, age, gender, region, tier, signup, opt_in)


def product(pid, name="Widget", category="Toys", price=D("10.00"), margin=D("0.20"), brand="Acme"):
    return (pid, name, category, price, margin, brand)


def campaign(cid, name, channel, category, budget, start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31),
             cpm=D("5.00"), audience="all"):
    return (cid, name, channel, category, start, end, D(str(budget)), cpm, audience)


_INGEST = dt.datetime(2024, 3, 2, 6, 0, tzinfo=dt.timezone.utc)


def purchase(tid, cid, amount, campaign_id=None, pid="P000000001", day=dt.datetime(2024, 3, 1, 10, 0),
             quantity=1, discount=D("0.00"), channel="online", exposed=None, ingested=_INGEST):
    amount = None if amount is None else D(str(amount))
    exposed = campaign_id is not None if exposed is None else exposed
    unit = amount if amount is not None else D("0.00")
    return (tid, cid, pid, day, quantity, unit, discount, amount, channel, campaign_id, exposed, ingested)


def write_raw(spark, folder, shoppers, products, campaigns, purchases):
    """Write the four extracts as ``<folder>/<name>.parquet``."""
    for name, rows in (("shoppers", shoppers), ("products", products), ("campaigns", campaigns),
                       ("purchases", purchases)):
        spec = schemas.RAW_TABLES[name]
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return str(folder)


def golden(spark, folder):
    """Four customers, four campaigns and sixteen purchases that can be checked by hand."""
    shoppers = [shopper(f"C00000000{i}") for i in range(1, 5)]
    products = [product("P000000001")]
    campaigns = [campaign("CAM001", "Alpha", "search", "Toys", 1000),
                 campaign("CAM002", "Beta", "social", "Beauty", 500),
                 campaign("CAM003", "Gamma", "search", "Grocery", 2000),
                 campaign("CAM004", "Delta", "email", "Apparel", 750)]
    spec = [
        (1, [("CAM001", 100), ("CAM001", 50), ("CAM002", 30), ("CAM003", 90)], []),
        (2, [("CAM002", 200)], [80, 120]),
        (3, [("CAM001", 60), ("CAM003", 40)], [20, 70, 110]),
        (4, [], [150, 10, 45, 35]),
    ]
    rows, n = [], 0
    for customer, exposed, organic in spec:
        for campaign_id, amount in exposed:
            n += 1
            rows.append(purchase(f"T{n:014d}", f"C00000000{customer}", amount, campaign_id))
        for amount in organic:
            n += 1
            rows.append(purchase(f"T{n:014d}", f"C00000000{customer}", amount))
    return write_raw(spark, folder, shoppers, products, campaigns, rows)
