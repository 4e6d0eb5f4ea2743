"""Product matching on hand-made rows and against brute force."""

from outage_claims.operators import match
from outage_claims.sources.tables import read_catalogue, read_tickets
from tests import rows as R
from tests.conftest import tables_dir

PRODUCTS = ["Ethernet Line", "Ethernet Line Plus", "IP VPN", "ip vpn", "VPN", "  ", "", None, "Accès Fibre", "Voice", "Voice"]


def _records(spark):
    return R.tickets(spark, [
        {"sr_num": "SR1", "incident_id": "INC1", "asset_description": "ethernet line plus 10G"},
        {"sr_num": "SR1", "incident_id": "INC1", "asset_description": "ETHERNET LINE 1G"},
        {"sr_num": "SR2", "incident_id": "INC2", "asset_description": "IP VPN and Voice"},
        {"sr_num": "SR2", "incident_id": "INC2", "asset_description": "legacy access"},
        {"sr_num": "SR3", "incident_id": "INC3", "asset_description": "ip vpn"},
        {"sr_num": "SR4", "incident_id": "INC4", "asset_description": "two  spaces ACCÈS FIBRE"},
        {"sr_num": None, "incident_id": "INC5", "asset_description": None},
        {"sr_num": "SR6", "incident_id": "New Record", "asset_description": "Voice"},
    ])


def test_pairs_and_na(spark):
    got = sorted(
        (tuple(r) for r in match.match_products(_records(spark), R.catalogue(spark, PRODUCTS)).collect()),
        key=lambda r: tuple(str(x) for x in r),
    )
    by_asset = {}
    for sr, inc, asset, product, matched in got:
        by_asset.setdefault(asset, []).append((product, matched))
    assert sorted(by_asset["ethernet line plus 10G"]) == [("Ethernet Line", True), ("Ethernet Line Plus", True)]
    assert sorted(by_asset["IP VPN and Voice"]) == [
        ("IP VPN", True), ("VPN", True), ("Voice", True), ("Voice", True), ("ip vpn", True)]
    assert by_asset["legacy access"] == [("NA", False)]
    assert by_asset[None] == [("NA", False)]
    assert sorted(by_asset["two  spaces ACCÈS FIBRE"]) == [("  ", True), ("Accès Fibre", True)]


def test_longest_match_unmatched_outranks(spark):
    got = {(r.sr_num, r.incident_id): (r.product, r.asset_description)
           for r in match.longest_product_match(_records(spark), R.catalogue(spark, PRODUCTS)).collect()}
    assert got[("SR1", "INC1")] == ("Ethernet Line Plus", "ethernet line plus 10G")
    assert got[("SR2", "INC2")] == ("NA", "legacy access")
    assert got[("SR3", "INC3")][0] in ("IP VPN", "ip vpn")
    assert got[("SR4", "INC4")] == ("Accès Fibre", "two  spaces ACCÈS FIBRE")
    assert got[(None, "INC5")] == ("NA", None)
    assert ("SR6", "New Record") not in got


def test_label_by_asset_matches_brute_force(spark):
    cat = R.catalogue(spark, PRODUCTS)
    labelled = match.label_by_asset(_records(spark), cat).select("asset_description", "product").collect()
    usable = [p for p in PRODUCTS if p]
    for r in labelled:
        hits = [p for p in usable if r.asset_description is not None and p.upper() in r.asset_description.upper()]
        expected = min(hits, key=lambda p: (-len(p), p)) if hits else None
        assert r.product == expected, (r, expected)
