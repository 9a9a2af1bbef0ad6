"""Small hand-built tables under the declared schemas. The default names,
addresses and e-mails are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from listsync import schemas

D = Decimal


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def customer(cid, email, gender="f", created="2020-01-01 00:00:00", birth="1980-05-05 00:00:00",
             address=None):
    return dict(customer_id=cid, email=email, gender=gender, created_at=ts(created),
                birth_date=birth, default_address_id=address)


def address(aid, cid, country=1, company=None, street="Main 1", city="Town", zip_="12345"):
    return dict(address_id=aid, customer_id=cid, country_id=country, company=company,
                street=street, city=city, zip=zip_)


def order(oid, cid, email, when="2023-01-01 10:00:00", status=1, first="Ada", last="Kern",
          street="Order St 1", city="City", zip_="11111", country="Germany"):
    enc = lambda s: None if s is None else bytearray(s.encode("latin-1"))
    return dict(order_id=oid, customer_id=cid, email=email, first_name=enc(first),
                last_name=enc(last), gender="f", street=enc(street), city=enc(city), zip=zip_,
                country=enc(country), purchased_at=None if when is None else ts(when),
                status_id=status)


def line(oid, pid, name="Thing", price="1.0000", qty=1):
    return dict(order_id=oid, product_id=pid, product_name=bytearray(name.encode("latin-1")),
                price=D(price), quantity=qty)


def subscriber(cid, email, first="Sue", last="Sub", when="2022-06-01 08:00:00", status=1):
    return dict(customer_id=cid, email=email, first_name=first, last_name=last,
                subscribed_at=None if when is None else ts(when), mail_status=status)


def receiver(rid, group, email, active=None, source="old", attributes=None):
    return dict(receiver_id=rid, group_id=group, email=email, registered=1, activated=1,
                deactivated=None, active=active, source=source, attributes=attributes)


class Shop:
    """Tables of one hand-built shop, as DataFrames."""

    def __init__(self, spark, customers=(), addresses=(), countries=((1, "Germany"),),
                 orders=(), lines=(), subscribers=(), target=()):
        self.customers = frame(spark, schemas.SHOP_CUSTOMERS, customers)
        self.addresses = frame(spark, schemas.SHOP_ADDRESSES, addresses)
        self.countries = spark.createDataFrame(list(countries), schemas.SHOP_COUNTRIES)
        self.orders = frame(spark, schemas.SHOP_ORDERS, orders)
        self.lines = frame(spark, schemas.SHOP_ORDER_LINES, lines)
        self.subscribers = frame(spark, schemas.SHOP_SUBSCRIBERS, subscribers)
        self.target = frame(spark, schemas.TARGET_RECEIVERS, target)

    def write(self, folder: str) -> str:
        for name, df in [("shop_customers", self.customers), ("shop_addresses", self.addresses),
                         ("shop_countries", self.countries), ("shop_orders", self.orders),
                         ("shop_order_lines", self.lines), ("shop_subscribers", self.subscribers),
                         ("target_receivers", self.target)]:
            df.write.parquet(f"{folder}/{name}.parquet")
        return folder
