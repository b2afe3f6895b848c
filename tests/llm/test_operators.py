"""Operators on text collections, against brute force, round trips and odd rows.

All texts and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.llm import (
    decontamination,
    extraction,
    html_tree,
    language_model,
    license_scan,
    near_duplicates,
    packing,
    page_labels,
    quality,
    sharding,
    token_counts,
    tokens,
    url_filter,
)

RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdeéß", k=RANDOM.randint(1, 7))) for _ in range(400)]


def sentence(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    """Documents with exact and near copies, nulls, blanks, ties, repeated rows and one very long text."""
    base = [sentence(RANDOM.choice([1, 4, 5, 60, 200])) for _ in range(60)]
    near = [b.rsplit(" ", 1)[0] + " changed" for b in base[:20]]
    odd = [None, "", " \t\n", "\u2028\nx y\n\u2028\n\u2028", "one", "THE Same\x0bwords", "the same words", sentence(30_000), "a b c " * 300]
    rows = list(enumerate(base + near + base[:5] + odd))
    return [*rows, rows[3], (None, "no id here at all"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    extra = [(d, t, "x", "y", 1) for d, t in texts]  # names that operators use themselves
    return spark.createDataFrame(extra, "doc_id long, text string, kept string, bucket string, part int").repartition(3)


def words(text, lower=True):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for _, text in texts:
        w = words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    ids = [d for d, _ in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if ids[a] is not None and ids[b] is not None and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    want = Counter(
        (d, len(s), min(ids[k] for k in range(len(ids)) if root[k] == r) if d is not None else None)
        for d, s, r in zip(ids, sets, root, strict=True)
    )
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"] or r["doc_id"] is None) for r in found)
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id IS NOT NULL").count() == len({c for d, _, c in want if d is not None})


@pytest.mark.parametrize("crowd", [near_duplicates.CROWD, 20])
def test_near_duplicates_among_many_edited_copies(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    draw = random.Random(8)
    base = [f"w{k}" for k in range(120)]
    copies = []
    for k in range(700):
        copy = list(base)
        for place in draw.sample(range(120), draw.choice([2, 3, 4, 5])):
            copy[place] = f"edit{k}at{place}" if draw.random() < 0.5 else f"edit{place}"
        copies.append(copy)
    sets = [{tuple(c[k : k + 5]) for k in range(116)} for c in copies]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(k, " ".join(c)) for k, c in enumerate(copies)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == dict(enumerate(root))


def test_pages_with_a_common_part_need_few_comparisons(spark, monkeypatch):
    """Pages that share two thirds of their words are no near duplicates; comparing them must not grow with their square."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "CROWD", 8)
    compared = []
    blocks = near_duplicates._blocks

    def counted(*args):
        found = blocks(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_blocks", counted)
    common = " ".join(f"c{k}" for k in range(200))
    pages = [(k, f"{common} " + " ".join(f"p{k}w{j}" for j in range(100))) for k in range(600)]
    copy = (600, pages[7][1].rsplit(" ", 3)[0])
    found = near_duplicates.near_duplicates(spark.createDataFrame([*pages, copy], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {**{k: k for k in range(600)}, 600: 7}
    assert sum(compared) < 600


def test_quality_measurements_equal_brute_force(docs, texts):
    want = Counter()
    for d, text in texts:
        w = words(text, lower=False)
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want[d, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)] += 1
    found = quality.quality_verdicts(docs).collect()
    names = ("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r[n] for n in names) for r in found) == want
    accepted = quality.accepted_documents(docs)
    assert accepted.columns == docs.columns
    assert accepted.count() == sum(r["kept"] for r in found)
    few = {r["rule"]: r["failed"] for r in quality.ablations(quality.rule_ledger(docs), quality.BASE).collect()}
    assert few["few_words"] == sum(r["n_words"] < 50 for r in found)


def test_token_trees_equal_whole_encoding_after_edits():
    encode = tokens.encoder(tokens.default_ranks()).encode_ordinary
    for _ in range(60):
        text = sentence(RANDOM.choice([0, 1, 50, 900]))
        tree = token_counts.TokenTree(text, lambda part: len(encode(part)))
        for _ in range(5):
            start = RANDOM.randint(0, len(text))
            end = min(len(text), start + RANDOM.choice([0, 1, 300]))
            new = RANDOM.choice(["", " ", "\n x", "'s", "é" * 400])
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert (tree.text, tree.tokens) == (text, len(encode(text)))


def test_many_insertions_encode_little_again():
    encode = tokens.encoder(tokens.default_ranks()).encode_ordinary
    text = sentence(4000)
    tree = token_counts.TokenTree(text, lambda part: len(encode(part)))
    place = text.index(" ", 9000)
    for _ in range(2000):
        tree.replace(place, place, " more")
    assert tree.text == text[:place] + " more" * 2000 + text[place:] and tree.tokens == len(encode(tree.text))
    assert tree.encoded_again < 2000 * 4 * token_counts.LEAF_CHARS
    tree.replace(0, len(tree.text), "")
    assert (tree.text, tree.tokens) == ("", 0)
    tree.replace(0, 0, "back again")
    assert (tree.text, tree.tokens) == ("back again", len(encode("back again")))


def test_ranks_equal_the_tokenizer_file():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "don't  stop\n\n x", "<|endoftext|> ½ Ⅷ ١٢", "a  <|endoftext|>  b<|endoftext|>", " " * 5000, sentence(500)]
    for text in texts:
        assert tokens.token_ids(tokens.default_ranks())(text) == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs, texts):
    rows = packing.pack(docs, capacity=64).collect()
    encode = tokens.encoder(tokens.default_ranks()).encode_ordinary
    want = Counter((d, len(encode(t or "")) + 1) for d, t in texts)
    starts = Counter(r["doc_id"] for r in rows if r["piece"] == 0)
    assert starts == Counter(d for d, _ in texts)
    assert sum(r["length"] for r in rows) == sum(n * k for (_, n), k in want.items())
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert by_sequence.get(r["sequence_id"], 0) == r["offset"]
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 64
    assert len(by_sequence) <= 1.05 * sum(by_sequence.values()) / 64 + 1


def test_local_search_empties_bins():
    start = Counter({(6, 3): 1, (5, 4): 1, (1,): 1, (1, 1): 0})
    better = packing.improve_bins(+start, 10)
    assert sum(better.values()) == 2
    assert sorted(x for b, n in better.items() for x in b * n) == [1, 3, 4, 5, 6]


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(texts)
    assert all(len({r["shard"] for r in rows if r["text_crc32"] == c}) == 1 for c in {r["text_crc32"] for r in rows})
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.schedule({1: 5, 2: 4, 3: 3, 4: 2}, 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_edited_benchmark_items_are_found(spark, docs):
    item = sentence(40).split()
    edited = [w if k % 9 else "edited" for k, w in enumerate(item)]
    rows = [(500, f"{sentence(80)} {' '.join(item)} {sentence(9)}"), (501, f"{sentence(20)} {' '.join(edited)}")]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["score"]) for r in decontamination.benchmark_leaks(more, items).collect()}
    assert set(found) == {500, 501} and found[500] == (7, 1.0) and 0.5 < found[501][1] < 1
    assert decontamination.without_leaks(more, items).count() == more.count() - 2


def brute_force_score(item, doc):
    """Smith-Waterman over words, cell by cell."""
    row, best = [0] * (len(doc) + 1), 0
    for a in item:
        new = [0]
        for k, b in enumerate(doc):
            new.append(max(0, row[k] + (2 if a == b else -1), row[k + 1] - 1, new[k] - 1))
        row, best = new, max(best, *new)
    return best / (2 * len(item))


def test_leaks_equal_an_alignment_of_all_pairs(spark):
    draw = random.Random(3)
    items = [[draw.choice(VOCABULARY) + "q" * (k % 3 == 0) for _ in range(40)] for k in range(12)]
    rows = [(1000 + k, sentence(60)) for k in range(20)]
    for k, item in enumerate(items):
        copy = [w if draw.random() > 0.12 else "edited" for w in item]
        rows += [(k, " ".join(copy)), (100 + k, " ".join(item[5:])), (200 + k, f"{sentence(9)} {' '.join(copy)} {sentence(300)}")]
        rows += [(300 + k, " ".join(item[:13]))]
    want = set()
    for d, text in rows:
        for k, item in enumerate(items):
            if brute_force_score(words(" ".join(item)), words(text)) >= 0.5:
                want.add((d, k))
    bench = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    assert {(k, k) for k in range(12)} <= want and all(d < 300 for d, _ in want)
    for order in (rows, rows[::-1], sorted(rows, key=lambda r: r[0] % 7)):
        found = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        assert {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(found, bench).collect()} == want


def test_main_text_leaves_furniture_out(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><ul><li>menu</ul></nav><div class='cookie-notice'>ok?</div>"
        "<article><h1>T &amp; U</h1><p>One <b>two</b>\n three<p>Four{}<p>Subscribe now</p><div id=comments><p>hi</div>"
        "<script>x='</p>'</script></article><footer>f</footer>"
    )
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(15)] + [(90, None, None), (91, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extraction.extract_main_text(pages).collect()}
    assert got[3] == "Four3"  # what all fifteen pages share is their template
    assert got[90] == got[91] == ""
    assert extraction.main_text(page.format(1), set()) == "T & U\nOne two three\nFour1\nSubscribe now"
    assert html_tree.parse("<p>a<!-- b").blocks == [(1, "a")]


def test_url_rules_and_learned_templates(spark):
    rules = [url_filter.Rule("block", "bad.example"), url_filter.Rule("allow", "bad.example", "/ok/")]
    urls = ["http://Sub.BAD.example/x?q#f", "https://bad.example/ok/1", "no url", None, "http://notbad.example/x/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("sub.bad.example", "/x", "bad.example/", "block")
    assert got[1] == ("bad.example", "/ok/1", "bad.example/ok/", "allow")
    assert got[2] == got[3] == ("", "", None, "allow")
    assert got[4][2:] == (None, "allow")


def test_labelled_page_texts_decide_urls_without_rules(spark):
    docs = [(k, f"Text  number {k}\nline {k}") for k in range(60)]
    labels = [(k, int(k >= 30), 0) for k in range(60)]
    page = "<html><body><article>{1}<p>Text number {0}</p><p>line {0}</p></article></body></html>"
    rows = [(k, f"http://{'poor' if k < 30 else 'good'}.example/{'ab'[k % 2]}/{k}", page.format(k, f"<h1>Title {k}</h1>" * (k % 3 > 0))) for k in range(60)]
    rows += [(60, "http://poor.example/new/1", None), (61, "http://good.example/new/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    labelled = page_labels.labelled_urls(
        pages,
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, [], labelled).collect()}
    assert got == {k: "block" if k < 30 or k == 60 else "allow" for k in range(62)}


def test_licenses_by_sentence_rules():
    wrapped = "// Redistribution and use in source and binary forms, with or without\n// modification, are permitted provided that the following conditions are met:"
    assert license_scan.sentence_ids(wrapped)[0] == ["bsd-grant"]
    assert license_scan.matched_licenses(["mit-grant", "mit-notice", "apache2-short"]) == ["MIT", "Apache-2.0"]
    assert license_scan.matched_licenses(["mit-notice", "mit-grant"]) == []
    assert license_scan.sentence_ids("Licensed under the Moon License.") == ([], 1)


def test_third_bsd_clause_and_wrapped_hints(spark):
    known = license_scan.SENTENCES
    two = ". ".join(known[name][0] for name in ("bsd-grant", "bsd-source", "bsd-binary"))
    third = (
        "3. Neither the name of Example Inc. nor the names of its\n * contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    lesser = known["lgpl3-later"][0]
    texts = [two, f"{two}.\n{third}", "All rights\nreserved.", f"This library is free software; {lesser}."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {0: ["BSD-2-Clause"], 1: ["BSD-3-Clause"], 2: ["All-rights-reserved"], 3: ["LGPL-3.0-or-later"]}


def test_language_model_beats_counts_on_held_out_texts(spark):
    languages = [RANDOM.sample(VOCABULARY, 40) for _ in range(4)]
    rows = [(k, " ".join(RANDOM.choices(languages[k % 4], k=60))) for k in range(1200)] + [(None, None), (5000, "")]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(scored) == len(rows)
    held = [r for r in scored if r["held_out"]]
    assert {r["doc_id"] for r in held} == {d for d, _ in rows if d is not None and zlib.crc32(str(d).encode()) % 5 == 1}
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    for run in (near_duplicates.near_duplicates, quality.quality_verdicts, packing.pack, sharding.shard_documents):
        assert run(none).count() == 0
    assert language_model.score_documents(none).count() == 0
    assert token_counts.recount_tokens(none).count() == license_scan.scan_licenses(none).count() == 0


def test_a_copyright_line_belongs_to_the_licence_below_it():
    ids = ["all-rights", "bsd-grant", "bsd-source", "bsd-binary"]
    assert license_scan.matched_licenses(ids) == ["BSD-2-Clause"]
    assert license_scan.matched_licenses([*ids, "all-rights"]) == ["BSD-2-Clause", "All-rights-reserved"]
