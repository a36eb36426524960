"""Run parameters for an expiry run.

Every operator takes one frozen ``Policy``.  The run time ``as_of`` is an
explicit parameter instead of the wall clock, so a run is deterministic and
can be replayed for past days.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

# The contact attribute fields a notice needs, in the order they are pivoted.
CONTACT_FIELDS = ("contactType", "emailAddress", "givenName", "surName")


@dataclass(frozen=True)
class Policy:
    """Thresholds, selection rules and addressing for one expiry run.

    ``ignore_case`` compares types, states, attribute keys, contact types and
    service names after ``lower()``; every other character (spaces, accents)
    stays significant.  ``compat`` selects the legacy rules:
    logins at or after ``as_of`` count, promotion happens only on a deadline
    equal to the run day and regardless of new logins.
    """

    as_of: datetime
    entity_type: str = "saml20-sp"
    state: str = "testaccepted"
    idle_days: int = 180
    grace_days: int = 60
    notice_days: int = 14
    contact_type: str = "technical"
    slots: tuple[int, ...] = (0, 1, 2)
    marker_key: str = "coin:gadgetbaseurl"
    blank_key: str = "AssertionConsumerService:0:Location"
    display_key: str = "name:en"
    route: str = "desk"
    desk_address: str = ""
    desk_name: str = ""
    from_address: str = ""
    from_name: str = ""
    ignore_case: bool = True
    compat: bool = False
    subject: str = "Connection expired"

    def __post_init__(self):
        if not isinstance(self.as_of, datetime):
            raise TypeError("as_of must be a datetime without time zone")
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a naive (time-zone free) datetime")
        if self.route not in ("desk", "contact"):
            raise ValueError("route must be 'desk' or 'contact'")

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def idle_cutoff(self) -> datetime:
        """Logins strictly before this instant are idle (time of day kept)."""
        return self.as_of - timedelta(days=self.idle_days)

    @property
    def grace_cutoff(self) -> datetime:
        """Entities registered strictly before this instant are past grace."""
        return self.as_of - timedelta(days=self.grace_days)

    @property
    def new_deadline(self) -> date:
        """Deadline given to a fresh notice: the run day plus the notice period."""
        return self.today + timedelta(days=self.notice_days)

    def contact_keys(self) -> list[str]:
        """The attribute keys of every contact field in every configured slot."""
        return [f"contacts:{s}:{f}" for s in self.slots for f in CONTACT_FIELDS]

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)
