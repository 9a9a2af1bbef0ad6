"""Sources: the shop tables, the target list snapshot and the delivery log,
read under their declared schemas."""

from listsync.sources.shop import (ShopTables, SchemaMismatch, check_schema, read_table,
                                   decode_latin1_columns, stage_shop_tables)
from listsync.sources.target import read_target, scan_target_receivers, read_delivery_log
from listsync.sources.jdbc import read_jdbc_table, read_shop_database

__all__ = ["ShopTables", "SchemaMismatch", "check_schema", "read_table",
           "decode_latin1_columns", "stage_shop_tables", "read_target",
           "scan_target_receivers", "read_delivery_log", "read_jdbc_table",
           "read_shop_database"]
