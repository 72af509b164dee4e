"""Benchmark passages in documents against a comparison at every alignment."""

from __future__ import annotations

import numpy as np
import pytest

from larder.llm import decontamination as leaks


def plain_leaks(docs, items):
    found = {}
    for d, doc in docs.items():
        for i, item in items.items():
            best = (0.0, 0)
            for start in range(1 - len(item), len(doc)):
                equal = [0 <= start + k < len(doc) and doc[start + k] == w for k, w in enumerate(item)]
                quoted = any(sum(equal[k:k + 13]) >= 12 for k in range(len(equal) - 12))
                if all(equal) if len(item) < 11 else sum(equal) * 2 >= len(equal) or quoted:
                    best = max(best, (sum(equal) / len(item), sum(equal)))
            if len(item) >= 5 and best[1]:
                found[d, i] = best[1]
    return found


@pytest.mark.parametrize("max_broadcast", [leaks.MAX_BROADCAST_SEEDS, 0])
def test_leaks_equal_a_comparison_at_every_alignment(spark, max_broadcast):
    rng = np.random.default_rng(8)
    fresh = lambda count: [f"w{n}" for n in rng.integers(0, 10**9, count)]
    # Made-up items of every kind of length, and documents that quote some of them whole, cut or changed.
    items = {n: fresh(size) for n, size in enumerate((3, 4, 5, 8, 10, 11, 12, 15, 30, 60))}
    items[20] = items[3]
    docs = {n: fresh(20) + item + fresh(20) for n, item in items.items()}
    docs |= {40 + n: item for n, item in items.items()}
    docs |= {80: items[8][:15], 81: items[9][20:40], 82: items[3][:7], 83: items[7][:6] + fresh(1) + items[7][7:],
             84: items[3][:4] + fresh(1) + items[3][5:], 85: fresh(3000) + items[3] + items[3], 86: []}
    frame = lambda rows, key: spark.createDataFrame(
        [(n, " ".join(words).upper(), 1) for n, words in rows.items()] + [(99, None, 1)], f"{key} bigint, text string, start int")
    got = leaks.find_leaks(frame(docs, "doc_id"), frame(items, "item_id"), max_broadcast=max_broadcast)
    assert {(r["doc_id"], r["item_id"]): r["matched"] for r in got.collect()} == plain_leaks(docs, items)
