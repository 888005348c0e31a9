"""Repeated strings, ordinary numbers and many identifiers in one text; all texts are made up."""

import numpy as np

from quire.llm import personal_data, repeated_substrings
from tests.llm.test_corpus_operators import frame, prose


def test_passages_of_over_fifty_words(spark, tmp_path):
    # 62 words of 5 letters are 371 bytes, less than a repeated string needs; 80 are 479
    short, long, text = prose(31, 62), prose(32, 80), [prose(40 + i, 70) for i in range(6)]
    texts = [f"{text[0]} {short} {text[1]}", f"{text[2]} {short}", f"{text[3]} {long} {text[4]}", f"é{long}é {text[5]}", prose(50, 200)]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: r for r in repeated_substrings.repeated_substring_report(spark, str(tmp_path)).collect()}
    assert [out[i]["n_removed"] for i in (1, 2, 5)] == [0, 0, 0]
    assert [out[i]["text"] for i in (1, 2, 5)] == [texts[0], texts[1], texts[4]]
    assert out[3]["text"] == f"{text[3]}  {text[4]}" and out[3]["n_removed"] == 479
    assert out[4]["text"] == f"éé {text[5]}" and out[4]["n_bytes"] == len(texts[3].encode())


def test_ordinary_numbers_are_not_taken_for_phone_numbers(spark):
    texts = [f"my number is +1 555 010 {i:04} ok" for i in range(6)] + [f"the order number is {2024000001 + i} ok" for i in range(300)]
    found = personal_data.find_personal_data(frame(spark, texts)).collect()
    assert sum(len(r["base"]) for r in found) == 6 and not any(r["learned"] for r in found)


def test_thousands_of_addresses_in_one_text(spark):
    text = " ".join(f"é{i}, n{i}@site{i}.example.org;" for i in range(6_000))
    (row,) = personal_data.find_personal_data(frame(spark, [text])).collect()
    assert len(row["base"]) == 6_000 and np.all(np.diff([s["start"] for s in row["base"]]) > 0)
    assert all(text[s["start"] : s["end"]] == s["value"] for s in row["base"][::997])
