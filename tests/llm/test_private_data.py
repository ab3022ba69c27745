"""Personal data against a plain Python version. All addresses, numbers and texts are made up for the tests."""

import random
import re
from hashlib import sha256

from starforge.llm.private_data import KINDS, find, report

SCHEMA = "doc_id long, text string, spans string, copy string, term int"
# The four forms as plain patterns.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def spans(text):
    found = []
    for kind, pattern in FORMS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(found)


def as_text(found):
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def made_up_texts():
    rng = random.Random(6)
    texts = [None, "", "no data", "a@b.c_d@e.f.g", "@", "x@y", "x@y.", "1.2.3.4.5.6.7.8", "256.1.1.1 0000255.1.1.1", "+1 (017) 555-7713.",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "é😀 4111111111111111 ß +49 30 1234567", "+1 2", "1" * 3000,
             "a" * 40000 + "@b" + ".c" * 20000, "1 " * 30000, "9." * 9000, "+1" + " " * 20000, "me@x.yz " * 1500]
    return texts + ["".join(rng.choice("ab1123405@..-- +()é") for _ in range(rng.choice([20, 80, 400]))) for _ in range(400)]


def test_forms_match_plain_patterns(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", "clash", 1) for i, t in enumerate(texts + texts[:5])]
    for r in report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        want = spans(rows[r.doc_id][1])
        assert as_text(want) == ",".join(s for s in r.spans.split(",") if not s.startswith("term")), r.doc_id
        assert r.base_sha256 == sha256(as_text(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in want) for k in range(4)]


def test_terms_that_reveal_a_value_are_marked(spark):
    rng = random.Random(1)
    common = ["the", "game", "rolled", "again", "today", "with", "dice"]
    fill = lambda: " ".join(rng.choice(common) for _ in range(12))
    rows = [f"{fill()} Zyx wrote from zyx@mail.example {fill()}" for _ in range(8)]  # "zyx" reveals the address
    rows += [f"{fill()} no address but zYx {fill()}", "xzyx zyxé", *[fill() for _ in range(200)]]
    rows += [f"qwv once@mail.example {fill()}"] * 20  # copies of one text are no evidence
    table = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in find(table, least=5).collect()}
    marked = {i: [rows[i][s.start:s.end] for s in r.spans if s.kind == KINDS.index("term")] for i, r in got.items()}
    assert marked[0] == ["Zyx", "wrote", "from", "zyx"] and marked[8] == ["zYx"]
    assert not any(marked[i] for i in range(9, len(rows)))
    assert got[8].masked == rows[8].replace("zYx", "[term]")
    assert got[0].masked == rows[0].replace("Zyx wrote from zyx@mail.example", "[term] [term] [term] [email]")
    assert got[9].masked == rows[9] and set(got[0].asDict()) == {"doc_id", "text", "spans", "copy", "term", "masked"}


def test_plan_stays_in_the_jvm_and_takes_empty_tables(spark):
    empty = find(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == []
    plan = empty._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
