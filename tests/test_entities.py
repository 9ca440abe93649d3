"""Entity resolution and near-duplicate names against brute force in Python."""

from __future__ import annotations

import datetime as dt
import itertools

from claimwise.functions.text import normalize_value
from claimwise.plans import checks, entities
from claimwise.plans.silver import AuditState


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _components(nodes, groups):
    uf = UnionFind()
    for n in nodes:
        uf.find(n)
    for members in groups.values():
        for a, b in zip(members, members[1:]):
            uf.union(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(uf.find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_member_entity_resolution(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = AuditState.from_dir(spark, base).members.where("MemberID IS NOT NULL").collect()
    groups = {}
    for r in rows:
        if r.Email is not None:
            groups.setdefault(("e", r.Email.strip().lower()), []).append(r.MemberID)
        if r.Name is not None and r.DOB is not None:
            groups.setdefault(("n", normalize_value(r.Name), r.DOB), []).append(r.MemberID)
    want = _components({r.MemberID for r in rows}, groups)
    got = {r.MemberID: (r.cluster_id, r.cluster_size) for r in entities.member_entity_resolution(spark, base).collect()}
    assert got == want


def test_member_clusters_on_built_rows(spark, tmp_path):
    # Made-up members: M1-M2 share an e-mail (case and spaces differ), M2-M3 share a
    # name and birth date (spacing differs), M4 shares only a name, M5 has no e-mail.
    day = "2024-01-01"
    rows = [
        ("M1", "Ann Lee", "1980-01-01", "ann@example.com"),
        ("M2", "Bo Chan", "1990-05-05", " ANN@example.com "),
        ("M3", "bo  chan", "1990-05-05", "bo@example.com"),
        ("M4", "Ann Lee", "1970-01-01", "x@example.com"),
        ("M5", "Cy Dunn", None, None),
    ]
    spark.createDataFrame(
        [(m, n, dob, "F", "R", "HMO", day, e, "1.0", day, dt.date(2024, 1, 1))
         for m, n, dob, e in rows],
        "MemberID string, Name string, DOB string, Gender string, Region string, PlanType string, "
        "EffectiveDate string, Email string, IsActive string, LastUpdated string, DeliveryDate date",
    ).write.parquet(str(tmp_path / "member_feed.parquet"))
    got = {r.MemberID: (r.cluster_id, r.cluster_size)
           for r in entities.member_entity_resolution(spark, str(tmp_path)).collect()}
    assert got == {"M1": ("M1", 3), "M2": ("M1", 3), "M3": ("M1", 3), "M4": ("M4", 1), "M5": ("M5", 1)}


def test_shared_address_groups(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = AuditState.from_dir(spark, base).addresses.collect()
    groups = {}
    nodes = set()
    for r in rows:
        if None in (r.ProviderID, r.address, r.city, r.state):
            continue
        nodes.add(r.ProviderID)
        key = tuple(normalize_value(x) for x in (r.address, r.city, r.state))
        groups.setdefault(key, []).append(r.ProviderID)
    want = {k: v for k, v in _components(nodes, groups).items() if v[1] >= 2}
    got = {r.ProviderID: (r.group_id, r.group_size)
           for r in entities.shared_address_provider_groups(spark, base).collect()}
    assert got == want


def test_fuzzy_provider_names(spark, data_root):
    base = f"{data_root}/sf0.1"
    names = {
        normalize_value(r.Name)
        for r in AuditState.from_dir(spark, base).providers.where("Name IS NOT NULL").collect()
    }
    names = sorted(n for n in names if len(n) >= 8)
    want = set()
    for a, b in itertools.combinations(names, 2):
        if abs(len(a) - len(b)) <= 2:
            d = levenshtein(a, b)
            if 1 <= d <= 2:
                want.add((min(a, b), max(a, b), d))
    got = {(r.name_a, r.name_b, r.distance) for r in entities.fuzzy_provider_name_matches(spark, base).collect()}
    assert got == want


def test_normalized_duplicate_names(spark, data_root):
    base = f"{data_root}/sf0.01"
    members = AuditState.from_dir(spark, base).members.where("MemberID IS NOT NULL AND Name IS NOT NULL").collect()
    by_name = {}
    for r in members:
        entry = by_name.setdefault(normalize_value(r.Name), (set(), set()))
        entry[0].add(r.MemberID)
        entry[1].add(r.Name)
    want = {k: (len(m), len(v)) for k, (m, v) in by_name.items() if len(m) > 1}
    got = {r.normalized_name: (r.distinct_members, r.raw_variants)
           for r in checks.duplicate_member_names_normalized(spark, base).collect()}
    assert got == want


def test_normalisation_rules():
    # Made-up names for the test.
    assert normalize_value("  ANNA  Smith ") == "anna smith"
    assert normalize_value("José") == normalize_value("José")
    assert normalize_value("Straße") == "strasse"
    assert normalize_value("José") != normalize_value("Jose")
    assert normalize_value(None) is None
