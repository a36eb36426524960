"""Builds small registries in memory for tests.

Every entity, login, attribute and e-mail address here is made up for the
tests.  The base entity is in scope (test-state service provider), was
registered on 2023-01-01, has revisions 0 and 1 with the pointer on 1, one
login on 2023-06-01, a complete technical contact in slot 0 of revision 1,
and no gadget or ACS attributes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import SparkSession

from dormancy.sources.tables import (
    CONNECTION_REVISIONS,
    CONNECTIONS,
    ENTITY_METADATA,
    EXPIRY_LEDGER,
    LOGIN_LOG,
    Tables,
)

BASE_CREATED = datetime(2023, 1, 1)
BASE_LOGIN = datetime(2023, 6, 1)


def base_contact(k: int, slot: int = 0, rev: int = 1) -> list[tuple[int, str, str | None]]:
    return [
        (rev, f"contacts:{slot}:contactType", "technical"),
        (rev, f"contacts:{slot}:emailAddress", f"c{k}.{slot}@example.org"),
        (rev, f"contacts:{slot}:givenName", f"Given{k}"),
        (rev, f"contacts:{slot}:surName", f"Sur{k}"),
    ]


@dataclass
class Entity:
    k: int
    name: str | None = None
    pointer: int = 1
    created: datetime | None = BASE_CREATED
    # rev -> (type, state, entityid or None for the registry name)
    revisions: dict[int, tuple[str, str, str | None]] | None = None
    logins: list[tuple[datetime | None, str | None]] | None = None  # (stamp, name or None for registry name)
    attrs: list[tuple[int, str, str | None]] | None = None
    ledger: list[tuple[str, date | None]] = field(default_factory=list)

    def resolved_name(self) -> str:
        return self.name or f"https://sp{self.k}.example.org/metadata"


@dataclass
class Registry:
    entities: list[Entity] = field(default_factory=list)

    def add(self, e: Entity) -> Entity:
        self.entities.append(e)
        return e

    def tables(self, spark: SparkSession) -> Tables:
        conns, revs, logs, meta, ledger = [], [], [], [], []
        rev_id = meta_id = 0
        for e in self.entities:
            name = e.resolved_name()
            conns.append((e.k, e.pointer, name, e.created))
            revisions = e.revisions or {0: ("saml20-sp", "testaccepted", None), 1: ("saml20-sp", "testaccepted", None)}
            for r, (typ, state, ent) in sorted(revisions.items()):
                rev_id += 1
                revs.append((rev_id, e.k, r, ent or name, typ, state, datetime(2023, 1, 1 + r), None))
            logins = [(BASE_LOGIN, None)] if e.logins is None else e.logins
            for stamp, who in logins:
                logs.append((stamp, f"urn:user:{e.k}", who or name, "https://idp.example.org", None, None))
            attrs = base_contact(e.k) + [(1, "name:en", f"Service {e.k}")] if e.attrs is None else e.attrs
            for r, key, value in attrs:
                meta_id += 1
                meta.append((meta_id, e.k, r, key, value, datetime(2023, 1, 1 + r)))
            for status, deadline in e.ledger:
                ledger.append((e.k, status, deadline))
        return Tables(
            connections=spark.createDataFrame(conns, CONNECTIONS),
            revisions=spark.createDataFrame(revs, CONNECTION_REVISIONS),
            logins=spark.createDataFrame(logs, LOGIN_LOG),
            metadata=spark.createDataFrame(meta, ENTITY_METADATA),
            ledger=spark.createDataFrame(ledger, EXPIRY_LEDGER),
        )
