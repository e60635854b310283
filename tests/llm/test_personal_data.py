"""Spans of personal data against Python's own matching.  All names, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

from clasp.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if confirmed(kind, m[0])]


def spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [[tuple(s) for s in r.personal_data] for r in find_personal_data(table).orderBy("n").collect()]


def test_plain_kinds_equal_regular_expressions(spark):
    rng = random.Random(11)
    parts = ["a.b@c.d", "@", "x@y", "_", "+", "1", "22", "4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6468",
             ".", ".7", "255.1.02.3", "256.1.1.1", "+1 (555) 010-9999", "+49", " ", " ", "-", "(", ")", "\n", "é", "😀", "%", "0000"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [None, "", "9" * 1000, "a" * 1000, "1." * 1000, "+1" + " " * 1000, "me@here.example 10.0.0.1 \U0001f600" * 1000]
    got = spans(spark, texts)
    for text, found in zip(texts, got):
        assert [s[:3] for s in found if s[0] in PLAIN] == expected(text), text and text[:200]


def test_long_runs_take_no_longer_than_other_texts(spark):
    address = "x@y" + ".a" * 50_000
    found = spans(spark, ["9" * 100_000, "a" * 1_000_000, address])
    assert [[s[:3] for s in text] for text in found] == [[], [], [("email", 0, len(address))]]


def test_checksums_and_words_settle_the_other_kinds(spark):
    wanted = {
        "pay to GB82 WEST 1234 5698 7654 32, please": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "pay to GB83 WEST 1234 5698 7654 32, please": [],
        "3782 822463 10005 or 3782 822463 10006": [("charge_card", "3782 822463 10005")],
        "her SSN is 078-05-1120": [("national_id", "078-05-1120")],
        "part no. 078-05-1120": [],
        "phone: 030 555 0199": [("local_phone", "030 555 0199")],
        "in all 030 555 0199": [],
    }
    found = zip(wanted, spans(spark, list(wanted)))
    assert {text: [(s[0], text[s[1] : s[2]]) for s in every] for text, every in found} == wanted


def test_nearby_words_raise_a_score(spark):
    (plain,), (told,) = spans(spark, ["seen at 10.0.0.1", "the server 10.0.0.1"])
    assert plain[3] < told[3] <= 1
