"""Run settings of an export, as one frozen object."""

from __future__ import annotations

import time
from dataclasses import dataclass, replace


class ConfigError(ValueError):
    """Raised for settings that cannot describe a valid export."""


@dataclass(frozen=True)
class ExportConfig:
    """Everything an export needs besides the tables.

    group_id: the mailing-list group the receivers are written to; required
        and non-blank for any job that touches the target.
    include_subscribers / include_buyers: which feeds are built. The shop's
        defaults export confirmed subscribers only; the buyer feed is an opt-in
        and is not a consent list.
    cancelled_status_id: the order status that does not count toward a buyer
        being active.
    relay_text: text that marks marketplace relay e-mail addresses; matched
        anywhere in the address, ignoring case.
    filter_order_email: also drop orders placed with a relay address (or no
        address) before a buyer's representative order is chosen.
    pick: which order line represents a buyer: "first" (oldest purchase) or
        "last" (newest purchase, freshest contact data).
    store_name, currency: constants written into every record and order item.
    as_of: the run's clock in epoch seconds, used for buyer activation times;
        now, if not given.
    source_timezone: the zone in which the shop's local timestamps are read.
    batch_size, buckets: how delivery requests are split for parallel sending.
    senders: how many tasks send at once, each with its own connection; the
        service's rate limit, not the cluster size, should decide it.
    """

    group_id: str = ""
    include_subscribers: bool = True
    include_buyers: bool = False
    cancelled_status_id: int = 8
    relay_text: str = "@marketplace.amazon.de"
    filter_order_email: bool = False
    pick: str = "first"
    store_name: str = "Shop"
    currency: str = "EUR"
    as_of: int | None = None
    source_timezone: str = "UTC"
    batch_size: int = 100
    buckets: int = 16
    senders: int = 16

    def __post_init__(self):
        if self.as_of is None:  # one clock for the whole run
            object.__setattr__(self, "as_of", int(time.time()))
        if self.pick not in ("first", "last"):
            raise ConfigError(f"pick must be 'first' or 'last', not {self.pick!r}")
        if not self.relay_text:
            raise ConfigError("relay_text must not be empty")
        if self.batch_size < 1 or self.buckets < 1 or self.senders < 1:
            raise ConfigError("batch_size, buckets and senders must be positive")

    def require_group(self) -> str:
        """Return the group id, refusing a missing or blank one."""
        if self.group_id is None or not str(self.group_id).strip():
            raise ConfigError("group_id must be a non-empty mailing-list group id")
        return str(self.group_id)

    def with_(self, **changes) -> "ExportConfig":
        return replace(self, **changes)
