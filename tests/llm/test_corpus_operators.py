"""Corpus operators on small invented rows, nulls and repeats included."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import (
    line_quality,
    near_duplicates,
    nearest_vectors,
    packing,
    page_text,
    personal_data,
    pieces,
    repeated_lines,
    repeated_substrings,
    similar_vectors,
)
from tests.conftest import data_dir

DOCS = "doc_id long, text string, id string, row string, version int"


def frame(spark, texts, first=1):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y", 7) for i, t in enumerate(texts, first)], DOCS)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


def test_later_line_passages_go(spark):
    passage = "one\ntwo\n\nthree\nfour"
    docs = frame(spark, [f"start\n{passage}\nend", f"other\n{passage}\nlast", "one\ntwo", None, "", "x\n" * 5 + "x"])
    out = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert [out[i]["text"] for i in range(1, 7)] == [f"start\n{passage}\nend", "other\nlast", "one\ntwo", None, "", "x"]
    assert out[1]["version"] == 7 and out[1]["row"] == "y"
    twice = docs.unionByName(docs.filter("doc_id = 1"))
    assert repeated_lines.remove_repeated_lines(twice).count() == 7
    assert repeated_lines.remove_repeated_lines(docs.filter("false")).count() == 0


def test_cut_lines_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    texts = ["\n".join(rng.choice(["a", "b", "c", "", " "], rng.integers(0, 30))) for _ in range(60)]
    texts += ["\n".join(f"line {i % 5000}" for i in range(20_000))]
    seen, expected = set(), {}
    for n, text in enumerate(texts, 1):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for at in range(len(filled) - 2):
            window = tuple(lines[i] for i in filled[at : at + 3])
            if window in seen:
                gone |= set(range(filled[at], filled[at + 2] + 1))
            seen.add(window)
        expected[n] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    out = repeated_lines.remove_repeated_lines(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in out} == expected


def test_personal_data_formats_and_learned_ones(spark):
    # all identifiers here are invented
    cards = []
    for i in range(12):
        digits = f"4{i:02}0123456789{i:02}"
        total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(digits[::-1]))
        cards.append(digits + str(-total % 10))
    texts = [f"my card number {c} thanks" for c in cards]
    texts += ["my card number 4111 1111 1111 1112 thanks", "write to a.b@c.example.org or 10.0.0.1 not 10.0.0.999", "+1 (555) 010-9999", None, "", "9" * 50_000, "a" * 50_000]
    found = {r["id"]: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    kinds = lambda i, c="base": [(personal_data.KINDS[s["ord"]], s["value"]) for s in found[i][c]]
    assert [kinds(i + 1) for i in range(12)] == [[("card", c)] for c in cards]
    assert kinds(13) == [] and kinds(13, "learned") == [("card", "4111 1111 1111 1112")]
    assert kinds(14) == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1")]
    assert kinds(15) == [("phone", "+1 (555) 010-9999")]
    assert all(kinds(i) == kinds(i, "learned") == [] for i in (16, 17, 18, 19))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(frame(spark, texts)).collect()}
    assert clean[13] == "my card number [card] thanks" and clean[14] == "write to [email] or [ip] not 10.0.0.999"
    assert clean[16] is None and clean[18] == "9" * 50_000


def test_patterns_find_several_unseen_identifiers(spark):
    # all identifiers here are invented
    texts = [f"please call me on +1 555 010 {i:04} tonight" for i in range(6)]
    texts += [f"please call me on 555 010 {i:04} tonight" for i in range(10, 19)]
    numbers = [f"{4000123400000000 + 7919 * i}" for i in range(80)]
    texts += [f"the parcel number {n} arrived" for n in numbers]
    texts += [f"room code +1 555 020 {i:04} or" for i in range(6)] + [f"room code {i}@home or" for i in range(3)] + ["room code 555 0209 or"]
    found = {r["id"]: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    learned = {i: [(personal_data.KINDS[s["ord"]], s["value"]) for s in r["learned"]] for i, r in found.items() if r["learned"]}
    assert learned == {i - 3: [("phone", f"555 010 {i:04}")] for i in range(10, 19)}
    # a few parcel numbers pass as cards by accident; the others aren't taken for cards
    assert sum(bool(found[i]["base"]) for i in range(16, 96)) >= 5


def test_repeated_substrings_equal_brute_force(spark):
    shared, copy = prose(1, 90), prose(2, 120)
    texts = [prose(3, 50) + shared + prose(4, 40), "é" + shared + prose(5, 9), copy, copy, "ab" * 500, None, "", prose(6, 300), shared[:399]]
    out = {r["id"]: r for r in repeated_substrings.remove_repeated_substrings(frame(spark, texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    starts = pd.Series([r[i : i + 400] for r in raw for i in range(len(r) - 399)]).value_counts()
    for i, r in enumerate(raw, 1):
        gone = np.zeros(len(r), dtype=bool)
        for k in range(len(r) - 399):
            if starts[r[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert bytes(out[i]["kept"]) == bytes(np.frombuffer(r, dtype=np.uint8)[~gone])
        assert out[i]["n_removed"] == gone.sum() and out[i]["n_spans"] == (np.diff(np.r_[0, gone]) == 1).sum()


def test_near_duplicates_equal_brute_force(spark):
    base = prose(7, 200).split()
    texts = [" ".join(base)]
    for seed in range(40):
        words, rng = list(base), np.random.default_rng(seed)
        for at in rng.choice(200, seed // 8 + 1, replace=False):
            words[at] = f"new{seed}"
        texts.append(" ".join(words).upper() if seed == 3 else " ".join(words))
    texts += [texts[0], "few words", "FEW\twords", None, "", " \n", prose(8, 100)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    out = {r["id"]: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert [out[i]["component"] - 1 for i in range(1, len(texts) + 1)] == group
    assert [out[i]["n_shingles"] for i in range(1, len(texts) + 1)] == list(map(len, sets))
    assert near_duplicates.near_duplicates(frame(spark, texts).filter("false")).count() == 0


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    base = prose(11, 204).split()
    texts = [" ".join(base)]
    for changed in (4, 5):  # 180 of 220 shingles shared, then 175 of 225
        texts.append(" ".join(f"new{changed}" if i % 40 == 20 and i < 40 * changed else w for i, w in enumerate(base)))
    left = corpus_pipeline.drop_near_duplicates(spark, frame(spark, texts), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_one_row_of_each_group_stays(spark):
    text, other, third = prose(21, 60), prose(22, 60), prose(23, 60)
    rows = [(1, text), (1, text), (2, text), (2, other), (None, third), (None, third), (None, text), (3, " "), (4, None)]
    docs = spark.createDataFrame([(i, t, "x", "y", n) for n, (i, t) in enumerate(rows)], DOCS)
    left = near_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns
    found = {(r["doc_id"], r["text"]) for r in left.collect()}
    assert found == {(1, text), (2, other), (None, third), (3, " "), (4, None)} and left.count() == 5
    groups = near_duplicates.near_duplicates(docs).filter("n_shingles > 0").groupBy("component")
    out = {r["component"]: (r["n"], r["kept"]) for r in groups.agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()}
    assert out == {1: (4, 1), 2: (1, 1), None: (2, 1)}


def test_candidates_follow_the_similarity():
    for similarity in (60, 80, 85, 95):
        p, least = similarity / 100, math.ceil(64 * near_duplicates.candidate_share(similarity))
        assert sum(math.comb(64, k) * p**k * (1 - p) ** (64 - k) for k in range(least)) < 2e-5
        assert (1 - similarity / 100) ** near_duplicates.tree_count(similarity) <= 3e-7


def test_quality_on_held_out_documents(spark):
    report = line_quality.quality_report(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    rows = report.join(labels, "doc_id").filter("held_out").toPandas()
    assert len(rows) > 50 and (rows["predicted"] == rows["quality"]).mean() > 0.95
    model = line_quality.fit_lines(pd.Series([], dtype=object), np.zeros(0))
    scores = line_quality.score_texts(model, pd.Series([None, "", "a\n\nb", "word " * 20_000]))
    assert np.allclose(scores, 0.5)


def test_packing_places_every_token_once(spark):
    docs = spark.createDataFrame([(i, n) for i, n in enumerate([10, 700, 5000, 0, None, 4096, 513, 1, 1])], "doc_id long, n long")
    out = packing.pack_documents(docs, F.col("n")).collect()
    placed = sorted((p["doc_id"], p["first_token"], p["n_tokens"]) for r in out for p in r["pieces"])
    assert placed == [(0, 0, 10), (1, 0, 700), (2, 0, 4096), (2, 4096, 904), (5, 0, 4096), (6, 0, 513), (7, 0, 1), (8, 0, 1)]
    for r in out:
        assert r["n_tokens"] == sum(p["n_tokens"] for p in r["pieces"]) <= r["length"] in packing.LENGTHS
    assert packing.pack_documents(docs.filter("false"), F.col("n")).count() == 0


def test_token_counts_equal_the_library(spark):
    import base64

    import tiktoken

    # a made-up vocabulary: all bytes and a few longer parts
    words = [bytes([b]) for b in range(256)] + [b"th", b"the", b" t", b" the", b"  ", b"in", b"ing", "é".encode()]
    ranks = b"\n".join(base64.b64encode(w) + b" %d" % i for i, w in enumerate(words))
    coder = tiktoken.Encoding("test", pat_str=packing.WORD_PATTERN, mergeable_ranks={w: i for i, w in enumerate(words)}, special_tokens={})
    texts = ["the thing  in the\n\n end ", " the", "it's  é 12 345!?", "a\tb \n c", " ", "", None, "the " * 20_000, "x" * 5000, "\u00a0the\u3000thing"]
    out = frame(spark, texts).withColumn("n", packing.token_count(ranks, F.col("text"))).collect()
    assert {r["doc_id"]: r["n"] for r in out} == {i: len(coder.encode_ordinary(t or "")) for i, t in enumerate(texts, 1)}


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Home</a></nav>"
        "<article><h1>Head &amp; line</h1><p>One<br>two  <b>three<p>Four</p><div class='comments'><p>I agree with all of this</p></div>"
        "</article><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a href=x>Home</a></nav>")], "page_id long, html string")
    out = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert out == {1: "Head & line\nOne two three\nFour", 2: "", 3: "", 4: ""}


def test_linked_blocks_of_an_article_and_short_headings_stay():
    tree, words = page_text.block_tree(), "word " * 30
    article = (
        "<nav><a href=x>Home</a></nav><article><h2><a href=x>A linked heading</a></h2><p>Few words here</p>"
        "<ol><li><a href=x>First source</a><li><a href=x>Second source</a></ol></article><footer>us</footer>"
    )
    assert page_text.main_text(article, tree).split("\n") == ["A linked heading", "Few words here", "First source", "Second source"]
    plain = (
        f"<div><a href=x>Home</a></div><div><a href=x>About us</a></div><h1>A short page heading</h1><p>{words}</p>"
        f"<h2>Results</h2><h3>First part</h3><p>{words}</p><div><a href=x>Next</a></div><div>All rights reserved</div>"
    )
    kept = ["A short page heading", words.strip(), "Results", "First part", words.strip()]
    assert page_text.main_text(plain, tree).split("\n") == kept


def test_pieces_equal_the_library_and_round_trip(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello world", "  two  spaces ", "日本語 🎉x", "a\n\tb c", "<s> <0x41>", "a" * 3000, "", None, prose(9, 200)]
    model = pieces.read_model(spark, "file://" + path)
    rows = frame(spark, texts).withColumn("ids", pieces.encode_text(model, F.col("text")))
    out = {r["doc_id"]: r for r in rows.withColumn("back", pieces.decode_text(model, F.col("ids"))).collect()}
    library = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts, 1):
        assert out[i]["ids"] == (None if text is None else library.encode(text)) and out[i]["back"] == text
    both = pieces.encode_and_decode(frame(spark, texts).withColumn("ids", F.lit("old")), model).collect()
    assert {r["doc_id"]: (r["ids"], r["decoded"]) for r in both} == {i: (r["ids"], r["back"]) for i, r in out.items()}


def test_a_full_word_store_keeps_the_paths_at_hand(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        transducer = pieces.compile_model(file.read())
    monkeypatch.setattr(pieces, "KEPT_WORDS", 3)
    searched = []
    search = transducer.path
    monkeypatch.setattr(transducer, "path", lambda word: searched.append(word) or search(word))
    for text in ("one two three four five", "y" * 50 + " one six seven eight"):
        assert transducer.encode([text])[0].tolist() == library.encode(text)
    assert searched == [pieces.MARK + "y" * 50]  # all short words were found side by side


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 12))
    rows = np.r_[base, base + 0.15 * rng.standard_normal(base.shape), base[:5], 3 * base[:2]]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12]
    return rows, [*rows.tolist(), *odd]


def test_similar_vectors_equal_brute_force(spark, vectors):
    rows, values = vectors
    labels = [i % 3 if i % 17 else None for i in range(60)] * 2 + [i % 3 if i % 17 else None for i in range(5)] + [None, 1] + [1] * 6
    table = spark.createDataFrame(list(zip(range(len(values)), values, labels)), "id long, vector array<double>, label int")
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    label = np.array([-1 if v is None else v for v in labels[: len(rows)]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    group = similar_vectors.linked_groups(linked)
    out = {r["id"]: r for r in similar_vectors.similar_vectors(table).collect()}
    for i in range(len(values)):
        expected = (linked[i].sum(), group[i]) if i < len(rows) else (0, i)
        assert (out[i]["n_links"], out[i]["component"]) == expected
    assert linked.any()
    # repeated rows, and two vectors under one id, keep a result each
    one, other = [1.0, 0.0], [0.0, 1.0]
    again = spark.createDataFrame([(5, one, 1), (5, one, 1), (5, other, 1), (3, other, 1), (9, one, 2), (9, None, 1)], table.schema)
    found = sorted((r["id"], r["n_links"], r["component"]) for r in similar_vectors.similar_vectors(again).collect())
    assert found == [(3, 1, 3), (5, 1, 3), (5, 1, 5), (5, 1, 5), (9, 0, 9), (9, 0, 9)]
    assert similar_vectors.similar_vectors(again.filter("false")).count() == 0


def test_similar_vectors_are_stored_once_however_many_blocks_meet(spark, vectors):
    rows, _ = vectors
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())], "id long, vector array<double>, label int")
    linked = (unit := rows / np.linalg.norm(rows, axis=1)[:, None]) @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    group = similar_vectors.linked_groups(linked)
    out = {r["id"]: (r["n_links"], r["component"]) for r in similar_vectors.similar_vectors(table, tile=4).collect()}
    assert out == {i: (linked[i].sum(), group[i]) for i in range(len(rows))}
    packed = table.selectExpr("id", "string(label) label", "size(vector) size", "binary(string(vector)) vector")
    packed = packed.withColumn("key", F.unhex(F.md5("vector")))
    blocks = similar_vectors.vector_blocks(packed, 2, tile=4).select("n").collect()
    assert len(blocks) > 10
    assert sum(b["n"] for b in blocks) == len({tuple(v) for v in rows.tolist()})


def test_nearest_vectors_equal_brute_force(spark, vectors):
    rows, values = vectors
    table = spark.createDataFrame(list(enumerate(values)), "id long, vector array<double>")
    whole = table.withColumn("vector", F.transform("vector", lambda x: F.round(x * 9)))
    out = nearest_vectors.nearest_vectors(whole, whole.filter("id % 7 = 0"), k=4).collect()
    ints = np.array([[float(f"{x * 9:.20f}") for x in r] for r in rows])
    ints = (np.sign(ints) * np.floor(np.abs(ints) + 0.5)).astype(int)
    for q in range(0, len(rows), 7):
        score = ints @ ints[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != q][:4]
        assert [(r["id"], r["score"]) for r in sorted(out, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, score[i]) for i in best]
    assert nearest_vectors.nearest_vectors(whole.filter("false"), whole, k=4).count() == 0
    twice = nearest_vectors.nearest_vectors(whole.unionAll(whole), whole.unionAll(whole).filter("id % 7 = 0"), k=4)
    assert sorted(twice.collect()) == sorted(out)


def test_distant_groups_are_not_copied_to_queries(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = np.round(1000 * np.eye(8))
    points = np.round(np.repeat(centres, 100, axis=0) + rng.normal(0, 5, (800, 8)))
    table = spark.createDataFrame(list(enumerate(points.tolist())), "id long, vector array<double>")
    placed, place = [], nearest_vectors.placed_rows
    monkeypatch.setattr(nearest_vectors, "placed_rows", lambda *args: placed.append(place(*args)) or placed[-1])
    out = nearest_vectors.nearest_vectors(table, table.filter("id % 20 = 0"), k=3).collect()
    for q in range(0, 800, 20):
        score = (points @ points[q]).astype(int)
        best = [i for i in np.lexsort((np.arange(800), -score)) if i != q][:3]
        assert [r["id"] for r in sorted(out, key=lambda r: r["rank"]) if r["query_id"] == q] == best
    copies = placed[0].filter("not asks").groupBy("region").count().collect()
    assert copies and all(r["count"] < 400 for r in copies if r["region"] != nearest_vectors.OPEN)
    assert any(r["region"] != nearest_vectors.OPEN for r in copies)


def test_digest_of_untouched_text(spark):
    row = repeated_substrings.remove_repeated_substrings(frame(spark, ["abc"])).select(F.sha2("kept", 256).alias("h")).first()
    assert row["h"] == hashlib.sha256(b"abc").hexdigest()
