"""A plain-Python statement of the pipeline semantics, used as a test oracle.

Everything here runs on one machine over small tables; it exists only to
check the Spark jobs row by row.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import regex

WS = "\t\n\x0b\f\r\x85"
WS_RE = regex.compile(r"[\t\n\x0B\f\r\x85\p{Z}]")
CLEAN_RE = regex.compile(r"[^\P{P}-]|[0-9]| -")
WORD_RE = regex.compile(r"[\p{L}\p{M}\p{N}_]+")


def is_ws(ch: str) -> bool:
    return bool(WS_RE.fullmatch(ch))


def strip_ws(s: str) -> str:
    i, j = 0, len(s)
    while i < j and is_ws(s[i]):
        i += 1
    while j > i and is_ws(s[j - 1]):
        j -= 1
    return s[i:j]


def blank(s) -> bool:
    return s is None or (isinstance(s, float) and math.isnan(s)) or strip_ws(s) == ""


def norm_party(c):
    if c is None or (isinstance(c, float) and math.isnan(c)):
        return None
    t = strip_ws(c).lower()
    t = regex.sub(r"[\t\n\x0B\f\r\x85\p{Z}]+", "_", t)
    return t or None


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def current_lines(tables_dir: str):
    """{doc_id: [(line_no, text)]} of usable current lines, and {doc_id: party}."""
    lines = load(tables_dir, "manifesto_lines")
    reg = load(tables_dir, "manifestos")
    party = {int(r.doc_id): norm_party(none(r.corpus)) for r in reg.itertuples()}
    best = {}
    for r in lines.itertuples():
        key = (int(r.doc_id), int(r.line_no))
        cand = (r.ingested_at, int(r.line_id), none(r.text))
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    docs = defaultdict(list)
    for (d, ln), (_, _, text) in best.items():
        if d not in party or text is None:
            continue
        t = text.split("\t", 1)[0]
        if blank(t):
            continue
        docs[d].append((ln, t))
    for d in docs:
        docs[d].sort()
    return dict(docs), party


def doc_texts(tables_dir: str):
    docs, party = current_lines(tables_dir)
    return {d: " ".join(t for _, t in ls) for d, ls in docs.items()}, party


def pages(text: str):
    return [(i + 1, p.lower()) for i, p in enumerate([p for p in text.split("<pb") if p != ""])]


def sentences(text: str):
    t = regex.sub(r"[\t\n\f\r\p{Z}]", " ", text)
    t = regex.sub(r"([!?][.!?]*) +", "\\1\n", t)
    t = regex.sub(r"(\.) +(\p{Lu})", "\\1\n\\2", t)
    kept = [p for p in t.split("\n") if p.strip(" ") != ""]
    return [(i + 1, p.lower()) for i, p in enumerate(kept)]


def load_rules(tables_dir: str, stage: str):
    r = load(tables_dir, "rewrite_rules")
    r = r[r.stage == stage]
    shared = [(x.pattern, x.replacement) for x in r[r.corpus.isna()].sort_values("rule_no").itertuples()]
    own = defaultdict(list)
    for x in r[r.corpus.notna()].sort_values("rule_no").itertuples():
        own[x.corpus].append((x.pattern, x.replacement))
    return shared, own


def rewrite(text: str, party, rules):
    shared, own = rules
    for p, rep in shared + (own.get(party, []) if party is not None else []):
        text = text.replace(p, rep)
    return text


def stop_words(tables_dir: str):
    s = load(tables_dir, "stop_lists")
    shared, own = set(), defaultdict(set)
    for r in s.itertuples():
        w = strip_ws(r.word).lower()
        if not w:
            continue
        if none(r.corpus) is None:
            shared.add(w)
        else:
            own[r.corpus].add(w)
    return shared, own


def units(tables_dir: str, kind: str = "page", compound: bool = True):
    """[(doc_id, unit_no, party, text)] after clean, rules and trim, non-empty."""
    texts, party = doc_texts(tables_dir)
    rep = load_rules(tables_dir, "repair")
    comp = load_rules(tables_dir, "compound")
    out = []
    for d, text in texts.items():
        p = party[d]
        pieces = pages(text) if kind == "page" else sentences(text)
        for no, t in pieces:
            t = CLEAN_RE.sub("", t)
            t = rewrite(t, p, rep)
            if compound:
                t = rewrite(t, p, comp)
            t = strip_ws(t)
            if t:
                out.append((d, no, p, t))
    return out


def tokens(tables_dir: str, kind: str = "page", compound: bool = True, stops: bool = True):
    shared, own = stop_words(tables_dir)
    out = []
    for d, no, p, t in units(tables_dir, kind, compound):
        for i, w in enumerate(WORD_RE.findall(t)):
            if stops and (w in shared or (p is not None and w in own.get(p, set()))):
                continue
            out.append((d, no, i + 1, p, w))
    return out


def dictionary(tables_dir: str):
    t = load(tables_dir, "topic_terms")
    rows = set()
    for r in t.itertuples():
        p = strip_ws(r.pattern).lower()
        if p:
            rows.add((r.dictionary, r.topic, p))
    return sorted(rows)


def glob_match(word: str, pattern: str) -> bool:
    if "*" not in pattern and "?" not in pattern:
        return word.lower() == pattern
    rx = "".join(".*" if c == "*" else "." if c == "?" else regex.escape(c) for c in pattern)
    return regex.fullmatch(rx, word.lower(), flags=regex.S) is not None


def topic_scores(tables_dir: str, kind: str = "page", compound: bool = True, with_party_only: bool = True):
    toks = tokens(tables_dir, kind, compound)
    dic = dictionary(tables_dir)
    topics = sorted({(d, t) for d, t, _ in dic})
    pats = defaultdict(list)
    for d, t, p in dic:
        pats[(d, t)].append(p)
    by_unit = defaultdict(list)
    party = {}
    for d, no, _, p, w in toks:
        if with_party_only and p is None:
            continue
        by_unit[(d, no)].append(w)
        party[(d, no)] = p
    memo = {}
    out = []
    for key, ws in by_unit.items():
        total = len(ws)
        for dt in topics:
            hits = 0
            for w in ws:
                mk = (w, dt)
                if mk not in memo:
                    memo[mk] = any(glob_match(w, p) for p in pats[dt])
                hits += memo[mk]
            out.append((key[0], key[1], party[key], dt[0], dt[1], hits, total - hits, total, hits / total))
    return out


def tf_idf(counts: dict):
    """counts: {group: Counter(word)} -> {(group, word): (n, tf, idf, tf_idf)}."""
    groups = [g for g, c in counts.items() if sum(c.values()) > 0]
    n_groups = len(groups)
    df = Counter()
    for g in groups:
        for w in counts[g]:
            df[w] += 1
    out = {}
    for g in groups:
        total = sum(counts[g].values())
        for w, n in counts[g].items():
            tf = n / total
            idf = math.log(n_groups / df[w])
            out[(g, w)] = (n, tf, idf, tf * idf)
    return out

