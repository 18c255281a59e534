"""Recall extraction, latest versions and links against plain Python over the odd sample."""

import os

import pytest

from shelfcheck import schemas
from shelfcheck.plans.tables import EvidenceTables
from test_codes import python_rule
from test_recall_fields import python_identification, python_time


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    raw = spark.read.schema(schemas.RECALL_NOTICES).parquet(f"{folder}/recall_notices.parquet").collect()
    return EvidenceTables.read(spark, folder), [r for r in raw if r["categorie_produit"] == "alimentation"]


def _blocks(record):
    out = []
    for i, piece in enumerate(python_identification(record["identification_produits"]).split("|"), 1):
        block = piece.strip()
        code = block.split()[0] if block.split() else ""
        out.append((record["id"], record["numero_version"] or 0, i, code, python_rule(code)[0], block))
    return out


def test_extraction(odd):
    t, food = odd
    want = sorted((b for r in food for b in _blocks(r)), key=repr)
    got = sorted(((r["notice_id"], r["version"], r["block_no"], r["raw_code"], r["gtin"], r["raw_block"])
                  for r in t.recall_blocks.collect()), key=repr)
    assert got == want


def test_latest_versions_and_links(odd):
    t, food = odd
    best = {}
    for r in food:
        name = r["modeles_ou_references"] if r["libelle"] in (None, "") else r["libelle"]
        published = python_time(r["date_publication"])
        key = (-(r["numero_version"] or 0), published is None, -(published.timestamp() if published else 0),
               r["identification_produits"] or "null", name is None, name or "")
        if r["id"] not in best or key < best[r["id"]][0]:
            best[r["id"]] = (key, r["numero_version"] or 0)
    latest = {k: v[1] for k, v in best.items()}
    assert {r["notice_id"]: r["version"] for r in t.notices.collect()} == latest
    links = {}
    for r in food:
        if latest.get(r["id"]) != (r["numero_version"] or 0):
            continue
        for _, _, _, code, gtin, block in _blocks(r):
            if gtin is not None:
                entry = links.setdefault((r["id"], gtin), [code, set()])
                entry[0] = min(entry[0], code)
                entry[1].add(block)
    want = sorted((n, g, c, " | ".join(sorted(b))) for (n, g), (c, b) in links.items())
    got = sorted((r["notice_id"], r["gtin"], r["raw_code"], r["raw_blocks"]) for r in t.recall_links.collect())
    assert got == want
