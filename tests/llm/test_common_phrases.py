"""Similar short texts whose every phrase is common."""

import numpy as np

from clasp.llm.shingle_join import join_similar_texts


def test_similar_texts_meet_among_unlike_ones_with_the_same_phrases(spark):
    random = np.random.default_rng(3)
    word = lambda: f"w{random.integers(1 << 40)}"
    rows, wanted = [], {}
    for others in (50, 50, 50, 50, 300):
        words = [word() for _ in range(11)]
        for at in range(8):  # each phrase of four words, in texts that have nothing else in common
            for _ in range(others):
                rows.append(" ".join([word() for _ in range(4)] + words[at : at + 4] + [word() for _ in range(3)]))
        wanted[len(rows)] = wanted[len(rows) + 1] = len(rows)
        rows += [" ".join(words[:10]), " ".join(words)]
    order = random.permutation(len(rows))
    table = spark.createDataFrame([(int(i), rows[i]) for i in order], "doc_id bigint, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in join_similar_texts(table).collect()}
    assert got == {i: wanted.get(i, i) for i in range(len(rows))}
