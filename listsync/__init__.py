"""listsync: shop tables to mailing-list receivers, as Spark jobs.

The library turns an online shop's accounts, addresses, orders, order lines and
newsletter subscriptions into contact records ("receivers") for one group of a
mailing-list service, reduces them to one record per e-mail address and keeps a
target list in step with them, either as a table snapshot or through a
request-sending sink, in batch or incrementally with Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function; the jobs in
:mod:`listsync.jobs` compose them into whole runs.
"""

from listsync.config import ExportConfig, ConfigError

__all__ = ["ExportConfig", "ConfigError"]
