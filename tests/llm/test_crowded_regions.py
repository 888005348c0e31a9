"""Near copies among many documents that share most of their text."""

import numpy as np

from quire.llm import near_duplicates

from .test_corpus_operators import frame, prose


def test_no_link_is_lost_in_a_crowd(spark):
    passage, texts, expected = prose(1, 240), [], []
    for family in range(150):
        own = prose(100 + family, 160).split()
        for copy in range(2):
            words, rng = list(own), np.random.default_rng(1000 * copy + family)
            for at in rng.choice(160, 5 * copy, replace=False):
                words[at] = f"new{family}"
            texts.append(f"{passage} {' '.join(words)}")
            expected.append(2 * family + 1)
    for neighbours in (4, near_duplicates.NEIGHBOURS):
        groups = near_duplicates.near_duplicates(frame(spark, texts), neighbours=neighbours)
        assert [r["component"] for r in groups.orderBy("id").collect()] == expected
