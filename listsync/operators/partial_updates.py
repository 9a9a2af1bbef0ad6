"""Updates that carry only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync import schemas

FIELDS = ["registered", "activated", "deactivated", "active", "source"]


def partial_updates(receivers: DataFrame, held: DataFrame) -> DataFrame:
    """Per receiver that the list holds already (``held``, one row per e-mail,
    compared verbatim), how its new record differs, or empty collections.

    ``fields`` has the new values, as text, of the single fields that differ;
    ``attributes`` the entries that are new or have another value, and
    ``removed_attributes`` the keys that are gone; ``orders`` the items that differ
    from the one at the same position, counted from 1, and ``order_count`` the
    length of the new list, beyond which old items go. A null value equals null, but
    not a missing key; a null map or list counts as empty.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "email", *[F.col(c).alias(f"{name}_{c}") for c in FIELDS],
            F.coalesce("attributes", F.create_map().cast(schemas.ATTRIBUTES)).alias(f"{name}_attributes"),
            F.coalesce("orders", F.array().cast(schemas.ORDER_ITEMS)).alias(f"{name}_orders"))

    new, old = (lambda c: F.col(f"new_{c}")), (lambda c: F.col(f"old_{c}"))
    fields = F.filter(F.array(*[F.struct(F.lit(c).alias("name"), new(c).cast("string").alias("value"),
                                         new(c).eqNullSafe(old(c)).alias("same")) for c in FIELDS]), lambda f: ~f["same"])
    items = F.transform(new("orders"), lambda item, i: F.struct((i + 1).cast("int").alias("position"), item.alias("item")))
    differs = lambda p: ((p["position"] > F.size(old("orders")))
                         | ~p["item"].eqNullSafe(F.get(old("orders"), p["position"] - 1)))
    lacks = lambda attributes, key: ~F.map_contains_key(attributes, key)
    return side(receivers, "new").join(side(held, "old"), "email").select(
        "email", F.map_from_arrays(fields["name"], fields["value"]).alias("fields"),
        F.map_filter(new("attributes"), lambda k, v: lacks(old("attributes"), k)
                     | ~v.eqNullSafe(F.try_element_at(old("attributes"), k))).alias("attributes"),
        F.array_sort(F.filter(F.map_keys(old("attributes")), lambda k: lacks(new("attributes"), k))).alias("removed_attributes"),
        F.filter(items, differs).alias("orders"), F.size(new("orders")).alias("order_count"))
