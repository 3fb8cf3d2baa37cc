import hashlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from shopcube.llm import line_dedup

MENU = "Home | Products | About us | Contact | Imprint"
NOTICE = "Größere Änderungen an dieser Seite sind überall möglich"


def by_hand(docs, least_length=40, least_documents=5):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-2**63 if doc_id is None else doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        own = -2**63 if doc_id is None else doc_id
        gone = [k for line in lines if len(k := key(line)) >= least_length and len(holders[k]) >= least_documents and max(holders[k]) != own]
        kept = [line for line in lines if key(line) not in gone]
        out.append((doc_id, "\n".join(kept), len(lines), len(gone), max((len(holders[k]) for k in gone), default=0)))
    return sorted(out, key=str)


def documents():
    # made up for the test
    docs = [(i, f"{MENU}\nthis is the text of document number {i} and of no other\n{MENU.upper() if i % 2 else MENU}  ") for i in range(8)]
    docs += [(i, f"\t{NOTICE}\r\nshort\n\nshort") for i in range(20, 24)] + [(None, NOTICE), (None, None), (30, ""), (31, "\n\n")]
    docs += [(40, f"{MENU}\n{MENU}"), (40, f"{MENU}\nmore"), (41, "x" * 39), (42, NOTICE.replace("Ä", "ä"))]
    return docs + [(50 + i, "y" * 39) for i in range(6)] + [(60 + i, "z" * 40) for i in range(5)] + [(70 + i, "ü" * 39) for i in range(5)]


@pytest.mark.parametrize("shard_lines, shared_bytes", [(line_dedup.SHARD_LINES, line_dedup.SHARED_BYTES), (1, 10)])
def test_lines_equal_counting_by_hand(spark, shard_lines, shared_bytes):
    docs = spark.createDataFrame([(*d, 7) for d in documents()], "doc_id long, text string, n_lines int").repartition(3)
    left = line_dedup.drop_repeated_lines(docs, shard_lines=shard_lines, shared_bytes=shared_bytes)
    assert sorted(map(tuple, left.collect()), key=str) == by_hand(documents())


def test_stored_texts_equal_counting_by_hand(spark, mid_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    rows = line_dedup.drop_repeated_lines_job(spark, mid_dir).collect()
    expected = [(i, n, dropped, hashlib.sha256(text.encode()).hexdigest(), most) for i, text, n, dropped, most in by_hand(docs)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert sum(r.n_dropped for r in rows) > 0


def test_index_finds_every_line_and_no_other():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-2**63, 2**63 - 1, (3000, 2))
    lines = pd.DataFrame({"hash": hashes[:, 0], "fingerprint": hashes[:, 1], "n_docs": np.arange(3000) + 5, "keeper": np.arange(3000) * 7})
    lines["shard"] = lines["hash"] % 4
    rows = [line_dedup.build_shard(own).iloc[0] for _, own in lines.groupby("shard")]
    index = line_dedup.LineIndex(rows, 4)
    counts, keepers = index.find(hashes)
    assert (counts == lines["n_docs"]).all() and (keepers == lines["keeper"]).all()
    assert not index.find(rng.integers(-2**63, 2**63 - 1, (3000, 2)))[0].any()


def test_no_documents(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
