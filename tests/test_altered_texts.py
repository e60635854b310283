"""The edit-distance join against a comparison of all pairs."""

from __future__ import annotations

import random
import time

from clasp.operators.altered import bounded_distance, pair_altered_texts


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_equal_those_of_all_texts(spark):
    rng = random.Random(2)
    letters = "ab é\\\U0001f600"
    before = ["".join(rng.choices(letters, k=rng.randint(0, 70))) for _ in range(150)]
    before += ["shared start of many texts, number " + "".join(rng.choices("ab", k=8)) for _ in range(40)]

    def altered(text: str) -> str:
        for _ in range(rng.randint(0, 7)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", rng.choice(letters)]) + text[at + rng.randint(0, 1) :]
        return text

    after = [altered(text) for text in before] + [None, "", before[0]]
    first = lambda texts: {text: texts.index(text) for text in texts if text is not None}
    a, b = first([*before, None]), first(after)
    wanted = sorted(
        (i, j, d) for x, i in a.items() if x not in b for y, j in b.items() if y not in a
        if abs(len(x) - len(y)) <= 5 and (d := distance(x, y)) <= 5 and 10 * d <= max(len(x), len(y)))
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    got = sorted(map(tuple, pair_altered_texts(table([*before, None]), table(after)).collect()))
    assert got == wanted and len(wanted) > 50
    assert pair_altered_texts(table(before).limit(0), table(after)).count() == 0


def test_bounded_distance_equals_full_table():
    rng = random.Random(3)
    for _ in range(5000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(2))
        most, whole = rng.randint(0, 5), distance(a, b)
        assert bounded_distance(a, b, most) == (whole if whole <= most else None)


def test_time_does_not_grow_with_the_square_of_the_length(spark):
    text = "".join(random.Random(4).choices("abcdefgh ", k=400_000))
    table = lambda text: spark.createDataFrame([(1, text)], "id bigint, text string")
    begin = time.monotonic()
    assert [tuple(r) for r in pair_altered_texts(table(text), table(text[:9] + text[10:-7])).collect()] == []
    assert [tuple(r) for r in pair_altered_texts(table(text), table(text[:9] + text[10:-2])).collect()] == [(1, 1, 3)]
    assert time.monotonic() - begin < 60
