"""Source divergence against a brute-force version, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starforge.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n int, term string, rank int, p long"


def expected(rows, least, top):
    counts, spread, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        spread[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in spread[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(counter):
            size = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // (size + 5 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdEÉß😀") for _ in range(rng.randint(1, 4))) for _ in range(120)]
    rows = []
    for i in range(400):
        text = "-1 ".join(rng.choice(words[: 20 + 10 * (i % 9)]) for _ in range(rng.choice([1, 5, 40])))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "é", "z", None]), 1, "t", 1, 1))
    rows += [(500, None, "en", "silent", 1, "t", 1, 1), (501, "", "xx", "a", 1, "t", 1, 1), (502, "12", "xx", "b", 1, "t", 1, 1),
             (503, "alone", "yy", "only", 1, "t", 1, 1), (504, "long " * 30000, "en", "s1", 1, "t", 1, 1)]
    return rows + rows[:30]


@pytest.mark.parametrize("tile, block_bits, held", [(64, 14, 1 << 18), (2, 3, 50)])
def test_audit_matches_brute_force(spark, monkeypatch, tile, block_bits, held):
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(divergence, "HELD", held)
    rows = made_up_rows()
    got = divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(3), least=8, top=7)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 8, 7)


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []
