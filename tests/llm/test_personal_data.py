"""Personal data spans against plain regular expressions. All personal data here is made up."""

from __future__ import annotations

import random
import re

from basketflow.llm.personal_data import _listed, find_personal_data, train_judge
from basketflow.llm.trees import Trees


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def strict(text):
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, "phone", m.end()))
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(out))


PIECES = ["a.b@c.de", "@", ".", "x_y%1@mail.example.com_z@q.rr", "1.2.3.4", "256.1.1.1", "001.02.3.0004.5", "4111 1111 1111 1111",
          "4111-1111-1111-1111-", "4111111111111112", "4111  1111 1111 1111", "+1 (555) 010-0199", "+44 20 7946 0958", " ", "\n", "é🙂", "-", "7", "12 ", "+", "word "]


def test_strict_spans_equal_regular_expressions(documents):
    rng = random.Random(12)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(12))) for _ in range(600)]
    texts += [None, "", "a@b.cc"]
    long = {10_000: "x" * 300_000, 10_001: "1" * 100_000, 10_002: "1 2 " * 50_000}
    got = find_personal_data(documents([*enumerate(texts), *long.items()]), Trees([]), 2.0)
    got = {r[0]: r[1:] for r in got.select("doc_id", _listed(got["strict_spans"]), _listed(got["added_spans"])).collect()}
    for i, text in enumerate(texts):
        assert got[i] == (strict(text or ""), ""), text
    assert all(got[i] == ("", "") for i in long)


def test_trees_add_numbers_in_other_notations_only(documents):
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} now" for _ in range(300)] + [f"order {digits(13)}0 sent" for _ in range(300)]
    texts += ["call 1 (555) 010-0199 now", "order 12345678901230 sent"]
    docs = documents(texts)
    found = find_personal_data(docs, *train_judge(docs)).filter("doc_id >= 600")
    assert {r["doc_id"]: [s["kind"] for s in r["added_spans"]] for r in found.collect()} == {600: ["phone"], 601: []}
    assert train_judge(documents([]))[1] == 2.0


def test_many_national_numbers_and_unusual_addresses_are_found(documents):
    """The numbers and addresses are made up for the test."""
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} now" for _ in range(200)]
    texts += [f"write to {rng.choice('abc')}{digits(2)}@mail{digits(1)}.example.com now" for _ in range(200)]
    numbers = [f"({digits(3)}) {digits(3)}-{digits(4)}" for _ in range(400)] + [f"555-{digits(4)}" for _ in range(100)]
    others = ["jo@m\u00fcller.example", "jo@localhost", "jo at example dot com", "jo(at)example.com"]
    wanted = numbers + others
    docs = documents(texts + [f"call {x} now" for x in numbers] + [f"write to {x} now" for x in others] + ["call +1 (826) 555-4081 70.202.130.140 now", "on 2024-11-12 we", "order 5550199 sent"])
    found = find_personal_data(docs, *train_judge(docs)).filter("doc_id >= 400").orderBy("doc_id").collect()
    assert [[s["value"] for s in r["added_spans"]] for r in found] == [[x] for x in wanted] + [["+1 (826) 555-4081"], [], []]
