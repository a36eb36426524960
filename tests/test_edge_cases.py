"""Boundaries and odd rules of one run at 2024-07-01, one entity per case.

Cut-offs at that time: idle before 2024-01-03 00:00:00, grace before
2024-05-02 00:00:00; new deadlines are 2024-07-15.
"""

from datetime import date, datetime

import pytest
from registry_builder import Entity, Registry, base_contact

from dormancy.operators.candidates import find_candidates
from dormancy.operators.contacts import technical_contacts
from dormancy.operators.ledger import advance_ledger, ledger_state
from dormancy.operators.notices import build_outbox
from dormancy.operators.ledger import opened
from dormancy.policy import Policy

AS_OF = datetime(2024, 7, 1)
P = Policy(as_of=AS_OF, desk_address="desk@example.org", desk_name="Desk", from_address="no@example.org", from_name="Reg")
ACS = "AssertionConsumerService:0:Location"
GADGET = "coin:gadgetbaseurl"


def name_of(k):
    return f"https://sp{k}.example.org/metadata"


def build() -> Registry:
    r = Registry()
    r.add(Entity(1))
    r.add(Entity(2, logins=[(datetime(2024, 1, 3), None)]))
    r.add(Entity(3, logins=[(datetime(2024, 1, 2, 23, 59, 59), None)]))
    r.add(Entity(4, logins=[]))
    r.add(Entity(41, logins=[(None, None)]))
    r.add(Entity(5, logins=[], created=datetime(2024, 5, 2)))
    r.add(Entity(6, created=datetime(2024, 6, 20)))
    r.add(Entity(7, revisions={0: ("saml20-sp", "testaccepted", None), 1: ("saml20-sp", "prodaccepted", None)}))
    r.add(
        Entity(
            8,
            revisions={
                0: ("saml20-sp", "testaccepted", None),
                1: ("saml20-sp", "testaccepted", None),
                2: ("saml20-sp", "prodaccepted", None),
            },
        )
    )
    r.add(Entity(9, revisions={0: ("saml20-idp", "testaccepted", None), 1: ("saml20-idp", "testaccepted", None)}))
    r.add(Entity(10, attrs=base_contact(10) + [(1, GADGET, "https://gadget.example.org"), (1, ACS, "")]))
    r.add(Entity(11, attrs=base_contact(11) + [(0, GADGET, ""), (1, ACS, "")]))
    r.add(Entity(12, attrs=base_contact(12) + [(1, GADGET, "https://gadget.example.org"), (0, ACS, "")]))
    r.add(Entity(121, attrs=base_contact(121) + [(1, GADGET, "https://gadget.example.org"), (1, ACS, None)]))
    r.add(Entity(13, attrs=base_contact(13) + [(1, GADGET, None), (1, ACS, "")]))
    support0 = [(1, "contacts:0:contactType", "support"), (1, "contacts:0:emailAddress", "s@example.org")]
    r.add(Entity(14, attrs=support0 + base_contact(14, 1) + base_contact(14, 2)))
    blank_mail = [x if not x[1].endswith("emailAddress") else (1, x[1], "") for x in base_contact(15)]
    r.add(Entity(15, attrs=blank_mail))
    r.add(Entity(151, attrs=base_contact(151, 3)))
    r.add(Entity(16, attrs=base_contact(16) + [(1, "contacts:0:contactType", "technical")]))
    r.add(Entity(17, attrs=[x for x in base_contact(17) if not x[1].endswith("surName")]))
    r.add(Entity(18, revisions={0: ("saml20-sp", "testaccepted", None), 1: ("saml20-sp", "TestAccepted", None)}))
    r.add(Entity(19, logins=[(datetime(2024, 6, 1), None), (datetime(2024, 7, 2), None)]))
    r.add(
        Entity(
            20,
            revisions={0: ("saml20-sp", "testaccepted", "https://old20.example.org"), 1: ("saml20-sp", "testaccepted", None)},
            logins=[(datetime(2023, 6, 1), None), (datetime(2024, 6, 1), "https://old20.example.org")],
        )
    )
    r.add(Entity(21, ledger=[("pending", date(2024, 7, 10))]))
    r.add(Entity(22, ledger=[("pending", date(2024, 7, 10))], logins=[(datetime(2024, 6, 30), None)]))
    r.add(Entity(23, ledger=[("pending", date(2024, 7, 1))]))
    r.add(Entity(24, ledger=[("pending", date(2024, 6, 30))]))
    r.add(Entity(25, ledger=[("pending", date(2024, 7, 1))], logins=[(datetime(2024, 6, 30), None)]))
    r.add(Entity(26, ledger=[("removable", None)]))
    r.add(Entity(261, ledger=[("removable", None)], logins=[(datetime(2024, 6, 30), None)]))
    return r


@pytest.fixture(scope="module")
def tables(spark):
    return build().tables(spark)


def reasons(t, p):
    return {r["entity_id"]: r["reason"] for r in find_candidates(t, p).collect()}


def labelled_actions(t, p):
    cands = find_candidates(t, p)
    contacts = technical_contacts(cands, t.connections, t.revisions, t.metadata, p)
    lab = advance_ledger(ledger_state(t.ledger), contacts.select("entity_id"), p)
    return {r["entity_id"]: r["action"] for r in lab.collect()}, contacts


def test_candidates_default(tables):
    got = reasons(tables, P)
    idle = {1, 3, 6, 8, 12, 121, 13, 14, 15, 151, 16, 17, 18, 20, 21, 23, 24, 26}
    never = {4, 41}
    assert got == {**{k: "idle" for k in idle}, **{k: "never_used" for k in never}}


def test_login_boundaries(tables):
    got = reasons(tables, P)
    assert 2 not in got  # last login exactly at the idle cutoff
    assert got[3] == "idle"  # one second before it
    assert 5 not in got  # registered exactly at the grace cutoff
    assert got[6] == "idle"  # grace does not guard entities with old logins


def test_scope_and_exemptions(tables):
    got = reasons(tables, P)
    assert 7 not in got and 9 not in got  # out of scope by state or type
    assert 10 not in got and 11 not in got  # exempt OAuth clients
    assert {12, 121, 13} <= set(got)  # no current blank ACS, or NULL gadget


def test_case_rule(tables):
    assert 18 in reasons(tables, P)
    assert 18 not in reasons(tables, P.with_(ignore_case=False))


def test_future_logins_only_count_under_compat(tables):
    assert 19 not in reasons(tables, P)
    assert reasons(tables, P.with_(compat=True))[19] == "never_used"


def test_contacts(tables):
    actions, contacts = labelled_actions(tables, P)
    by_id = {r["entity_id"]: r for r in contacts.collect()}
    assert by_id[14]["slot"] == 1 and by_id[14]["email"] == "c14.1@example.org"
    assert 15 not in by_id and 151 not in by_id and 16 not in by_id
    assert by_id[17]["surname"] is None
    assert by_id[1]["display_name"] == "Service 1"


def test_ledger_transitions_default(tables):
    actions, _ = labelled_actions(tables, P)
    assert actions[1] == "open"
    assert actions[21] == "carry"
    assert actions[22] == "release"
    assert actions[23] == "promote"
    assert actions[24] == "promote"
    assert actions[25] == "release"
    assert actions[26] == "stay" and actions[261] == "stay"
    assert 15 not in actions  # a candidate without contact is never warned


def test_ledger_transitions_compat(tables):
    actions, _ = labelled_actions(tables, P.with_(compat=True))
    assert actions[24] == "carry"
    assert actions[25] == "promote"
    assert actions[23] == "promote"


def test_one_notice_per_open(tables):
    cands = find_candidates(tables, P)
    contacts = technical_contacts(cands, tables.connections, tables.revisions, tables.metadata, P)
    lab = advance_ledger(ledger_state(tables.ledger), contacts.select("entity_id"), P)
    box = build_outbox(opened(lab), contacts, P).collect()
    opens = [r["entity_id"] for r in lab.collect() if r["action"] == "open"]
    assert sorted(r["entity_id"] for r in box) == sorted(opens)
    assert len({r["notice_id"] for r in box}) == len(box)
    row17 = next(r for r in box if r["entity_id"] == 17)
    assert "null" not in row17["body"] and "Given17" in row17["body"]
    assert all(r["deadline"] == date(2024, 7, 15) for r in box)
    assert all("180" in r["body"] and "60" in r["body"] and "14" in r["body"] for r in box)


def test_contact_route_addresses_the_contact(tables):
    p = P.with_(route="contact")
    cands = find_candidates(tables, p)
    contacts = technical_contacts(cands, tables.connections, tables.revisions, tables.metadata, p)
    lab = advance_ledger(ledger_state(tables.ledger), contacts.select("entity_id"), p)
    box = {r["entity_id"]: r for r in build_outbox(opened(lab), contacts, p).collect()}
    assert box[17]["to_name"] == "Given17 "
    assert box[1]["to_address"] == "c1.0@example.org"
